SELECT y.*,
    CASE WHEN p.sales_revenue > 0 THEN
        CAST(y.sales_revenue - p.sales_revenue AS DOUBLE) / CAST(p.sales_revenue AS DOUBLE)
    END AS sales_growth,
    CAST(y.totalbankingdebt - p.totalbankingdebt AS DECIMAL(38, 2)) AS debt_change,
    (SELECT CAST(sum(e.ebitda) AS DOUBLE) / count(*) FROM borrower_years AS e
        WHERE e.entityid = y.entityid AND e.fiscal_year BETWEEN y.fiscal_year - 2 AND y.fiscal_year)
        AS ebitda_3y_mean
FROM borrower_years AS y
LEFT JOIN borrower_years AS p ON p.entityid = y.entityid AND p.fiscal_year = y.fiscal_year - 1
