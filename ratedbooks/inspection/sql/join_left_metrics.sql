SELECT a.pkid_, a.entityid, a.financialid, a.statementid,
    m.* EXCLUDE (entityid, financialid, statementid, inventory_per_load),
    d.chgcommonsharecapital_chgsharepremium
FROM annual_statements AS a
LEFT JOIN ledger_metrics AS m USING (entityid, financialid, statementid)
JOIN detail_records AS d ON d.pkid_ IS NOT DISTINCT FROM a.pkid_
