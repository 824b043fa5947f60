SELECT * FROM report_export
