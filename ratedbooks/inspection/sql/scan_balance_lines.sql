SELECT * FROM balance_line
