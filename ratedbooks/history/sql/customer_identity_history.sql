SELECT borrower AS entityid, min(versionid_) AS from_version, max(versionid_) AS to_version,
    cdicode, gc18, count(*) AS versions, bool_or(is_last) AS is_current
FROM (
    SELECT *, versionid_ = max(versionid_) OVER (PARTITION BY borrower) AS is_last,
        row_number() OVER (PARTITION BY borrower ORDER BY versionid_)
            - row_number() OVER (PARTITION BY borrower, cdicode, gc18 ORDER BY versionid_)
            AS stretch
    FROM customer_versions
)
GROUP BY borrower, cdicode, gc18, stretch
