-- Each record's latest version at the cutoff, matching borrowers as integers.
SELECT p.run_date, s.* REPLACE (p.entityid AS entityid, p.financialid AS financialid), p.cutoff
FROM typed_statements AS s
JOIN perimeter_by_run AS p ON s.borrower = p.borrower AND s.set_number = p.financialid
    AND s.statementid = p.statementid AND s.sourcepopulateddate_ <= p.cutoff
QUALIFY row_number() OVER (
    PARTITION BY p.run_date, s.pkid_ ORDER BY s.recency DESC, p.entityid DESC) = 1
