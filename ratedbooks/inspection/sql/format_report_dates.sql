SELECT a.pkid_, a.statementdatekey_, a.approveddate AS approved_at, d.publish_date, d.approveddate
FROM annual_statements AS a JOIN detail_records AS d ON d.pkid_ IS NOT DISTINCT FROM a.pkid_
