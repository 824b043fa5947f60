SELECT DISTINCT entityid, financialid, statementid, versionid_ AS max_versionid_, loaded_at, cutoff
FROM statement_perimeter JOIN versions_at_cutoffs USING (financialid, statementid, cutoff)
