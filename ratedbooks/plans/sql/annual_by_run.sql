-- The best twelve-month candidate of each record.
SELECT *
FROM candidates_by_run
WHERE statementmonths = 12
QUALIFY row_number() OVER (PARTITION BY run_date, pkid_ ORDER BY recency DESC,
    cdicode DESC NULLS LAST, gc18 DESC NULLS LAST, customer_entityid DESC) = 1
