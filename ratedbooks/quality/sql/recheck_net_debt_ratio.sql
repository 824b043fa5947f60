SELECT entityid2, financialid, statementid, fnc_year, totalbankingdebt, csh, ebitda,
    netbankingdebttoebitda,
    CAST(CAST(coalesce(sign(n) * sign(d) * ((200 * abs(n) + abs(d)) // nullif(2 * abs(d), 0)), 0)
        AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(19, 2)) AS recomputed
FROM (
    SELECT *, CAST((totalbankingdebt - csh) * 100 AS HUGEINT) AS n,
        CAST(ebitda * 100 AS HUGEINT) AS d
    FROM report_detail
)
WHERE netbankingdebttoebitda IS DISTINCT FROM recomputed
