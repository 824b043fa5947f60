SELECT * EXCLUDE (run_date) FROM ratios_by_run WHERE run_date = DATE '2022-08-05'
