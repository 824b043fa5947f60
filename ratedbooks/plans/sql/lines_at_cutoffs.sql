-- The distinct lines of that version from before the cutoff, on any account.
SELECT DISTINCT l.*, v.cutoff
FROM history_lines AS l JOIN versions_at_cutoffs AS v USING (financialid, statementid, versionid_)
WHERE l.sourcepopulateddate_ < v.cutoff
