SELECT group_id, fiscal_year, count(*) AS borrowers, count(DISTINCT financialid) AS financial_sets,
    sum(totalbankingdebt) FILTER (place = 1) AS group_debt,
    coalesce(sum(totalbankingdebt) FILTER (place > 1), 0) AS double_counted
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY group_id, fiscal_year, financialid ORDER BY totalbankingdebt DESC) AS place
    FROM borrower_years JOIN borrower_groups USING (entityid)
)
GROUP BY ALL
