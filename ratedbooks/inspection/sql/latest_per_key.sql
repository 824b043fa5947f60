SELECT *
FROM entity_version
QUALIFY row_number() OVER (PARTITION BY entityid
    ORDER BY versionid_ DESC NULLS LAST, cdicode DESC NULLS LAST, gc18 DESC NULLS LAST) = 1
