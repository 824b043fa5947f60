-- One row per reported statement and stored measure.
SELECT pkid_, entityid, statementyear, cutoff, measure, value
FROM reported_versions UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (
    run_date, pkid_, entityid, financialid, statementid, versionid_, statementyear, statementmonths,
    statementdatekey_, analyst, sourcepopulateddate_, borrower, set_number, recency, approveddate,
    cutoff, entityversion, customer_entityid, cdicode, gc18))))
