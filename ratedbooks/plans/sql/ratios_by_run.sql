-- The three ratios. DuckDB divides decimals as doubles, so they are worked out in whole cents.
WITH operands AS (
    SELECT run_date, pkid_,
        unnest(['gross', 'net', 'cover']) AS ratio,
        CAST(100 * unnest([totalbankingdebt,
            coalesce(totalbankingdebt, 0) - round(cashandequivalents, 2), round(ebitda, 2)])
            AS HUGEINT) AS n,
        CAST(100 * unnest([round(ebitda, 2), round(ebitda, 2), coalesce(interestexpense, 0)])
            AS HUGEINT) AS d
    FROM annual_by_run LEFT JOIN metrics_at_cutoffs USING (financialid, statementid, cutoff)
), quotients AS (
    SELECT *,
        CAST(CAST(sign(n) * sign(d) * ((200 * abs(n) + abs(d)) // nullif(2 * abs(d), 0))
            AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(19, 2)) AS or_null,
        CASE WHEN d = 0 THEN 0 ELSE or_null END AS or_zero
    FROM operands
)
SELECT run_date, pkid_,
    max(or_zero) FILTER (ratio = 'gross') AS totalbankingdebttoebitda,
    max(or_zero) FILTER (ratio = 'net') AS netbankingdebttoebitda,
    max(or_zero) FILTER (ratio = 'cover') AS interestcoverage,
    max(or_null) FILTER (ratio = 'gross') AS totalbankingdebttoebitda_or_null,
    max(or_null) FILTER (ratio = 'net') AS netbankingdebttoebitda_or_null,
    max(or_null) FILTER (ratio = 'cover') AS interestcoverage_or_null
FROM quotients
GROUP BY ALL
