SELECT pkid_, entityid, financialid, statementid, statementyear,
    CAST(row_number() OVER (PARTITION BY statementyear ORDER BY sha256('20220805|' || pkid_))
        AS INTEGER) AS draw_no,
    count(*) OVER (PARTITION BY statementyear) AS population
FROM annual_statements
WHERE pkid_ IS NOT NULL
QUALIFY draw_no <= 25
