SELECT d.entityid2, d.publish_date, count(*) AS row_count,
    count(DISTINCT a.statementid) AS statements
FROM detail_records AS d JOIN annual_statements AS a ON a.pkid_ IS NOT DISTINCT FROM d.pkid_
GROUP BY ALL
HAVING count(*) > 1
