SELECT * EXCLUDE (borrower, set_number, recency)
FROM typed_statements
WHERE pkid_ IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pkid_ ORDER BY recency DESC) = 1
