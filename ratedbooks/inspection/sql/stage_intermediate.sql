SELECT * FROM statement_perimeter
