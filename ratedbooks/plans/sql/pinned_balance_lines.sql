SELECT DISTINCT p.entityid, l.* EXCLUDE (cutoff)
FROM statement_perimeter AS p JOIN lines_at_cutoffs AS l USING (financialid, statementid, cutoff)
WHERE accountid IN (SELECT accountid FROM account_map)
