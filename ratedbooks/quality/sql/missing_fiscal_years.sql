SELECT entityid, financialid, CAST(unnest(range(fiscal_year + 1, next_year)) AS INTEGER) AS dates
FROM (
    SELECT *,
        lead(fiscal_year) OVER (PARTITION BY entityid, financialid ORDER BY fiscal_year)
            AS next_year
    FROM reported_years
)
