SELECT pkid_, entityid, financialid, statementid, versionid_, statementyear, statementmonths,
    statementdatekey_, analyst, sourcepopulateddate_, approveddate, cutoff, entityversion,
    customer_entityid, cdicode, gc18
FROM candidates_by_run
WHERE run_date = DATE '2022-08-05' AND entityid IN (SELECT entityid FROM review_request)
QUALIFY row_number() OVER (PARTITION BY pkid_ ORDER BY recency DESC,
    cdicode DESC NULLS LAST, gc18 DESC NULLS LAST, customer_entityid DESC) = 1
