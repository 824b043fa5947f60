SELECT * EXCLUDE (run_date) FROM measures_by_run WHERE run_date = DATE '2022-08-05'
