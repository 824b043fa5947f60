SELECT entityid, financialid, CAST(unnest(range(min_year, max_year + 1)) AS INTEGER) AS dates
FROM fiscal_year_coverage
