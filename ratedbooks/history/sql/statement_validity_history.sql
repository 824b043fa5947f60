SELECT *, lead(sourcepopulateddate_) OVER loads AS valid_to,
    lead(sourcepopulateddate_) OVER loads IS NULL AS is_current
FROM (
    SELECT * EXCLUDE (borrower, set_number, recency)
    FROM typed_statements
    WHERE pkid_ IS NOT NULL AND sourcepopulateddate_ IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pkid_, sourcepopulateddate_ ORDER BY recency DESC) = 1
)
WINDOW loads AS (PARTITION BY pkid_ ORDER BY sourcepopulateddate_)
