SELECT financialid, statementid, versionid_, metric, sum(factor * amount) AS total,
    count(DISTINCT accountid) AS accounts
FROM (SELECT DISTINCT financialid, statementid, versionid_, accountid, amount FROM history_lines)
JOIN account_map USING (accountid)
WHERE financialid IS NOT NULL AND statementid IS NOT NULL AND versionid_ IS NOT NULL
GROUP BY ALL
