SELECT financialid, statementid, versionid_, accountid, amount, count(*) AS line_count,
    count(DISTINCT sourcepopulateddate_) AS loads, sum(amount) - min(amount) AS dropped_amount
FROM keyed_lines
WHERE amount <> 0
GROUP BY ALL
HAVING count(*) > 1
