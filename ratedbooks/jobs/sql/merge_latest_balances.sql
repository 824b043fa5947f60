WITH stored AS (
    SELECT * EXCLUDE (amount) FROM latest_lines
    WHERE financialid IS NOT NULL AND statementid IS NOT NULL
), newer AS (
    SELECT DISTINCT * EXCLUDE (amount, last_loaded_at)
    FROM current_version_lines AS c
    WHERE NOT EXISTS (
        SELECT 1 FROM stored AS s
        WHERE s.financialid = c.financialid AND s.statementid = c.statementid
            AND s.sourcepopulateddate_ >= c.last_loaded_at)
)
SELECT * FROM stored ANTI JOIN newer USING (financialid, statementid)
UNION ALL SELECT * FROM newer
