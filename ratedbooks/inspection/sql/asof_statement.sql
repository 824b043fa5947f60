SELECT * EXCLUDE (run_date, borrower, set_number, recency)
FROM statements_by_run
WHERE run_date = DATE '2022-08-05'
