-- The standard run's detail rows with their record ids.
SELECT * EXCLUDE (run_date) REPLACE ('20210930' AS reference_date)
FROM detail_by_run
WHERE run_date = DATE '2022-08-05'
