SELECT * EXCLUDE (run_date, pkid_)
FROM export_by_run
WHERE run_date IN (SELECT ref_date FROM run_calendar)
