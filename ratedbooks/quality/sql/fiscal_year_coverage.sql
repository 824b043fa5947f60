WITH numbered AS (
    SELECT *,
        fiscal_year - row_number() OVER (PARTITION BY entityid, financialid ORDER BY fiscal_year)
            AS run
    FROM reported_years
)
SELECT entityid, financialid, min(fiscal_year) AS min_year, max(fiscal_year) AS max_year,
    CAST(count(*) AS INTEGER) AS years_reported,
    CAST(max(fiscal_year) - min(fiscal_year) + 1 - count(*) AS INTEGER) AS years_missing,
    CAST(max(run_length) AS INTEGER) AS longest_run,
    CAST(year(max(approveddate)) - max(fiscal_year) AS INTEGER) AS age_years
FROM (SELECT *, count(*) OVER (PARTITION BY entityid, financialid, run) AS run_length FROM numbered)
GROUP BY ALL
