SELECT * EXCLUDE (run_date, pkid_) REPLACE ('20210930' AS reference_date)
FROM export_by_run
WHERE run_date = DATE '2022-08-05'
