SELECT * EXCLUDE (n, d),
    CAST(CAST(coalesce(sign(n) * sign(d) * ((200 * abs(n) + abs(d)) // nullif(2 * abs(d), 0)), 0)
        AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(19, 2)) AS debt_to_ebitda
FROM (
    SELECT fnc_year, coalesce(approved_in, 'all') AS approval_year, count(*) AS statements,
        count(DISTINCT entityid) AS borrowers, count(*) FILTER (nt_incm < 0) AS loss_making,
        sum(sales_revenue) AS sales_revenue, sum(ebitda) AS ebitda,
        sum(totalbankingdebt) AS totalbankingdebt, sum(csh) AS csh,
        CAST(sum(totalbankingdebt) * 100 AS HUGEINT) AS n, CAST(sum(ebitda) * 100 AS HUGEINT) AS d
    FROM (SELECT *, left(approveddate, 4) AS approved_in FROM report_detail)
    GROUP BY fnc_year, ROLLUP (approved_in)
)
