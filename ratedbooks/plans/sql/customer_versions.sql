-- One row per borrower and customer version.
SELECT *
FROM typed_customers
WHERE borrower IS NOT NULL AND versionid_ IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY borrower, versionid_
    ORDER BY cdicode DESC NULLS LAST, gc18 DESC NULLS LAST, entityid DESC) = 1
