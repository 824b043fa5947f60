SELECT * FROM report_detail
