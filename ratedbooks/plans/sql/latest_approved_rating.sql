SELECT entityid, financialcontext, approveddate, updateddate_, sourcepopulateddate_
FROM ratings_by_run
WHERE run_date = DATE '2022-08-05'
