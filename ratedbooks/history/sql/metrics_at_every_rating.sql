SELECT DISTINCT entityid, cutoff, m.* EXCLUDE (cutoff, inventory_per_load)
FROM listed_by_any_rating JOIN metrics_at_cutoffs AS m USING (financialid, statementid, cutoff)
WHERE approveddate < TIMESTAMP '2022-08-06'
