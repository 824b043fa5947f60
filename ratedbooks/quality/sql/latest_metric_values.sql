-- One row per statement of the latest ledger and metric that it has lines for.
SELECT financialid, statementid, metric, sum(factor * amount) AS amount
FROM (SELECT DISTINCT financialid, statementid, accountid, amount FROM latest_lines)
JOIN account_map USING (accountid)
WHERE financialid IS NOT NULL AND statementid IS NOT NULL
GROUP BY ALL
