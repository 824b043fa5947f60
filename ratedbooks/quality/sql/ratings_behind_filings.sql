WITH reported AS (
    SELECT entityid, financialid, approveddate, cutoff, max(statementyear) AS reported_year
    FROM annual_statements
    WHERE statementyear BETWEEN 1000 AND 9999
    GROUP BY ALL
),
filings AS (
    SELECT statementyear, filed_at,
        try_cast(regexp_extract(entityid, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT)
            AS borrower
    FROM latest_statement_snapshot
    JOIN (SELECT pkid_, min(sourcepopulateddate_) AS filed_at FROM statement_version GROUP BY ALL)
        USING (pkid_)
    WHERE statementmonths = 12 AND statementyear BETWEEN 1000 AND 9999
)
SELECT entityid, financialid, approveddate, cutoff, reported_year,
    max(statementyear) AS newest_year, count(DISTINCT statementyear) AS newer_years,
    min(filed_at) AS first_filed_at, coalesce(min(filed_at) <= cutoff, false) AS known_at_rating
FROM reported
JOIN filings ON borrower = CAST(regexp_extract(entityid, '[+-]?[0-9]+') AS BIGINT)
    AND statementyear > reported_year
GROUP BY entityid, financialid, approveddate, cutoff, reported_year
