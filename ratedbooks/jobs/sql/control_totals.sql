-- What the served detail and export add up to, per fiscal year.
SELECT layout, fnc_year, count(*) AS row_count, count(DISTINCT entityid2) AS versioned_keys,
    sum(totalbankingdebt) AS totalbankingdebt, sum(inventory) AS inventory, sum(ebitda) AS ebitda,
    count(*) FILTER (totalbankingdebttoebitda IS NULL) AS null_leverage_rows
FROM (
    SELECT 'detail' AS layout, * FROM report_detail
    UNION ALL BY NAME
    SELECT 'export' AS layout, * FROM report_export
)
GROUP BY ALL
