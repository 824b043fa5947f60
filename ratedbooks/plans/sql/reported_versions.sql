-- The statement versions that the standard run reports, with all their columns.
SELECT * FROM annual_by_run WHERE run_date = DATE '2022-08-05'
