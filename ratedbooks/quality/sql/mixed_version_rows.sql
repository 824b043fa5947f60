SELECT pkid_, entityid, financialid, statementid, versionid_ AS statement_version,
    sourcepopulateddate_ AS statement_loaded_at, max_versionid_ AS ledger_version,
    loaded_at AS ledger_loaded_at
FROM annual_statements JOIN asof_balance_version USING (entityid, financialid, statementid)
WHERE versionid_ IS DISTINCT FROM max_versionid_
