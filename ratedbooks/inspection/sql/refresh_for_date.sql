SELECT * REPLACE ('20220805' AS reference_date) FROM report_export
