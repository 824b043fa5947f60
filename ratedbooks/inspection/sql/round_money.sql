SELECT pkid_, versionid_,
    CAST(COLUMNS(* EXCLUDE (pkid_, entityid, financialid, statementid, versionid_, statementyear,
        statementmonths, statementdatekey_, analyst, sourcepopulateddate_)) AS DECIMAL(19, 2))
FROM statement_version
