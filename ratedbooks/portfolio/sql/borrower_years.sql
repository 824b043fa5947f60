-- One report row per borrower and four-digit fiscal year.
SELECT CAST(entityid AS BIGINT) AS entityid, CAST(fnc_year AS INTEGER) AS fiscal_year, financialid,
    sales_revenue, ebitda, totalbankingdebt
FROM report_detail
WHERE fiscal_year BETWEEN 1000 AND 9999
QUALIFY row_number() OVER (PARTITION BY CAST(entityid AS BIGINT), fiscal_year
    ORDER BY statementid DESC NULLS LAST, financialid DESC, sales_revenue DESC, ebitda DESC,
        totalbankingdebt DESC) = 1
