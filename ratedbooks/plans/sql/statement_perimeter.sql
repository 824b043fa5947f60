SELECT * EXCLUDE (run_date, borrower) FROM perimeter_by_run WHERE run_date = DATE '2022-08-05'
