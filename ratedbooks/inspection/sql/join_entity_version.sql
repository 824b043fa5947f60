SELECT DISTINCT p.entityid, financialid, statementid, entityversion, cdicode, gc18
FROM perimeter_by_run AS p
JOIN customer_versions AS c ON c.borrower = p.borrower AND c.versionid_ = p.entityversion
WHERE run_date = DATE '2022-08-05'
