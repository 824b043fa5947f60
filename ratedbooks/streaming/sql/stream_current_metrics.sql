SELECT financialid, statementid, metric, versionid_, sum(factor * amount) AS total
FROM (
    SELECT DISTINCT financialid, statementid, versionid_, accountid, amount
    FROM current_version_lines
)
JOIN account_map USING (accountid)
GROUP BY ALL
