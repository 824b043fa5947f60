SELECT DISTINCT p.entityid, m.* EXCLUDE (cutoff)
FROM statement_perimeter AS p JOIN metrics_at_cutoffs AS m USING (financialid, statementid, cutoff)
