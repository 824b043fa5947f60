SELECT entityid, financialid, statementid, cutoff, count(*) AS lines,
    count(DISTINCT sourcepopulateddate_) AS loads
FROM (SELECT DISTINCT * FROM statement_perimeter)
JOIN history_lines USING (financialid, statementid)
WHERE sourcepopulateddate_ < cutoff
GROUP BY ALL
