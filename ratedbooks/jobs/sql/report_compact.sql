SELECT e.* EXCLUDE (run_date, pkid_, entityid2) REPLACE (
        d.cdicode AS cdi, d.inventory_once AS inventory, d.reference_date AS reference_date,
        d.totalbankingdebttoebitda AS totalbankingdebttoebitda),
    d.entityid2 AS entityid, d.financialid, d.statementid
FROM export_by_run AS e JOIN detail_records AS d ON d.pkid_ IS NOT DISTINCT FROM e.pkid_
WHERE e.run_date = DATE '2022-08-05'
