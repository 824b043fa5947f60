WITH newest AS (
    SELECT pkid_, sourcepopulateddate_ AS restated_at, measure, value
    FROM latest_statement_snapshot UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (
        pkid_, entityid, financialid, statementid, versionid_, statementyear, statementmonths,
        statementdatekey_, analyst, sourcepopulateddate_))))
)
SELECT pkid_, measure, entityid, statementyear, CAST(r.value AS DECIMAL(38, 2)) AS rated_value,
    CAST(n.value AS DECIMAL(38, 2)) AS current_value, restated_at
FROM reported_measures AS r JOIN newest AS n USING (pkid_, measure)
WHERE restated_at > cutoff AND rated_value IS DISTINCT FROM current_value
