-- The four-digit years that the report has for each borrower and set.
SELECT customer_entityid AS entityid, borrower, financialid, statementyear AS fiscal_year,
    max(approveddate) AS approveddate
FROM reported_versions
WHERE statementyear BETWEEN 1000 AND 9999
GROUP BY ALL
