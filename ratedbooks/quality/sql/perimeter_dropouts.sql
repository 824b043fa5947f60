WITH dropped AS (
    SELECT DISTINCT *
    FROM perimeter_by_run ANTI JOIN annual_statements USING (entityid, financialid, statementid)
    WHERE run_date = DATE '2022-08-05'
)
SELECT p.entityid, p.financialid, p.statementid,
    CASE
        WHEN count(s.entityid) = 0 THEN 'no_statement'
        WHEN count(*) FILTER (s.sourcepopulateddate_ <= p.cutoff) = 0 THEN 'not_yet_loaded'
        WHEN count(*) FILTER (s.sourcepopulateddate_ <= p.cutoff AND s.statementmonths = 12) = 0
            THEN 'not_annual'
        WHEN count(c.borrower) = 0 THEN 'no_customer_version'
        ELSE 'superseded'
    END AS reason,
    count(s.entityid) AS candidate_rows
FROM dropped AS p
LEFT JOIN typed_statements AS s
    ON s.entityid = p.entityid AND s.set_number = p.financialid AND s.statementid = p.statementid
LEFT JOIN customer_versions AS c ON c.borrower = p.borrower AND c.versionid_ = p.entityversion
GROUP BY ALL
