SELECT pkid_, entityid, financialid, statementid, versionid_, statementyear, statementmonths,
    commonsharecapital, sharepremium, sourcepopulateddate_, cutoff
FROM statements_by_run
WHERE run_date = DATE '2022-08-05'
