SELECT DISTINCT p.entityid, r.versionid_ AS rated_version, c.versionid_ AS current_version,
    r.cdicode AS rated_cdicode, c.cdicode AS current_cdicode,
    r.gc18 AS rated_gc18, c.gc18 AS current_gc18
FROM perimeter_by_run AS p
JOIN customer_versions AS r ON r.borrower = p.borrower AND r.versionid_ = p.entityversion
JOIN (
    SELECT * FROM customer_versions
    QUALIFY versionid_ = max(versionid_) OVER (PARTITION BY borrower)
) AS c ON c.borrower = p.borrower
WHERE p.run_date = DATE '2022-08-05'
    AND (r.cdicode IS DISTINCT FROM c.cdicode OR r.gc18 IS DISTINCT FROM c.gc18)
