SELECT fiscal_year, borrowers, total_debt,
    min(position) FILTER (running * 2 >= total_debt) AS borrowers_to_50,
    min(position) FILTER (running * 5 >= total_debt * 4) AS borrowers_to_80,
    min(debt) FILTER ((borrowers - position + 1) * 2 >= borrowers) AS median_debt,
    sum(pow(debt / total_debt, 2)) AS herfindahl
FROM (
    SELECT fiscal_year, totalbankingdebt AS debt,
        count(*) OVER (PARTITION BY fiscal_year) AS borrowers,
        sum(totalbankingdebt) OVER (PARTITION BY fiscal_year) AS total_debt,
        count(*) OVER largest_first AS position, sum(totalbankingdebt) OVER largest_first AS running
    FROM borrower_years
    WHERE totalbankingdebt > 0
    WINDOW largest_first AS (PARTITION BY fiscal_year ORDER BY totalbankingdebt DESC, entityid)
)
GROUP BY ALL
