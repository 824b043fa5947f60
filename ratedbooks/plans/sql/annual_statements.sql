SELECT pkid_, entityid, financialid, statementid, versionid_, statementyear, statementdatekey_,
    analyst, sourcepopulateddate_, approveddate, cutoff, entityversion, customer_entityid, cdicode,
    gc18
FROM reported_versions
