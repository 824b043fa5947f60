WITH banded AS (
    SELECT entityid, fiscal_year,
        CASE
            WHEN totalbankingdebt <= 0 THEN 'no_debt'
            WHEN ebitda <= 0 THEN 'no_earnings'
            WHEN totalbankingdebt <= 3 * ebitda THEN 'low'
            WHEN totalbankingdebt <= 6 * ebitda THEN 'medium'
            ELSE 'high'
        END AS band
    FROM borrower_years
)
SELECT b.fiscal_year, a.band AS from_band, b.band AS to_band, count(*) AS borrowers,
    count(*) / sum(count(*)) OVER (PARTITION BY b.fiscal_year, a.band) AS share
FROM banded AS a JOIN banded AS b ON b.entityid = a.entityid AND b.fiscal_year = a.fiscal_year + 1
GROUP BY b.fiscal_year, a.band, b.band
