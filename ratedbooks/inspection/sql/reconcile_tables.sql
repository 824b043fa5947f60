SELECT financialid, statementid, versionid_, statement_loaded, ledger_loaded,
    CASE WHEN ledger_loaded IS NULL THEN 'only_statements'
        WHEN statement_loaded IS NULL THEN 'only_ledger' ELSE 'differs' END AS status
FROM (
    SELECT set_number AS financialid, statementid, versionid_,
        min(sourcepopulateddate_) AS statement_loaded
    FROM typed_statements GROUP BY ALL
)
FULL JOIN (
    SELECT financialid, statementid, versionid_, min(sourcepopulateddate_) AS ledger_loaded
    FROM history_lines GROUP BY ALL
) USING (financialid, statementid, versionid_)
WHERE financialid IS NOT NULL AND statementid IS NOT NULL AND versionid_ IS NOT NULL
    AND statement_loaded IS DISTINCT FROM ledger_loaded
