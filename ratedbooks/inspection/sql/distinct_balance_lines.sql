SELECT *
FROM lines_at_cutoffs SEMI JOIN statement_perimeter USING (financialid, statementid, cutoff)
