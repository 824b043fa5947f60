-- The statements that each run's ratings list, with repeats.
SELECT run_date, borrower, entityid, financialid, unnest(statementids) AS statementid,
    entityversion, approveddate, sourcepopulateddate_ AS cutoff
FROM ratings_by_run
WHERE borrower IS NOT NULL AND financialid IS NOT NULL
