-- Every visible version of a rated statement, paired with every copy of its customer version.
SELECT p.run_date, s.* REPLACE (p.financialid AS financialid), p.approveddate, p.cutoff,
    p.entityversion, c.entityid AS customer_entityid, c.cdicode, c.gc18
FROM typed_statements AS s
JOIN perimeter_by_run AS p ON s.entityid = p.entityid AND s.set_number = p.financialid
    AND s.statementid = p.statementid AND s.sourcepopulateddate_ <= p.cutoff
JOIN typed_customers AS c ON c.borrower = p.borrower AND c.versionid_ = p.entityversion
