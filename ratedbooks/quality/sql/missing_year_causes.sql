SELECT g.entityid, g.financialid, g.dates AS fiscal_year,
    CASE
        WHEN count(s.borrower) = 0 THEN 'never_filed'
        WHEN count(*) FILTER (s.statementmonths = 12) = 0 THEN 'not_annual'
        WHEN count(p.borrower) FILTER (s.statementmonths = 12) = 0 THEN 'not_in_rating'
        WHEN count(*) FILTER (s.statementmonths = 12 AND s.sourcepopulateddate_ <= p.cutoff) = 0
            THEN 'loaded_late'
        ELSE 'other'
    END AS cause
FROM missing_fiscal_years AS g
JOIN (SELECT DISTINCT entityid, borrower FROM reported_years) AS b USING (entityid)
LEFT JOIN typed_statements AS s
    ON s.borrower = b.borrower AND s.set_number = g.financialid AND s.statementyear = g.dates
LEFT JOIN (SELECT * FROM perimeter_by_run WHERE run_date = DATE '2022-08-05') AS p
    ON p.borrower = s.borrower AND p.financialid = s.set_number AND p.statementid = s.statementid
GROUP BY ALL
