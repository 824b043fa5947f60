WITH chosen AS (
    SELECT *
    FROM (
        SELECT 'history' AS side, * FROM entity_version
        UNION ALL SELECT 'mirror', * FROM entity_mirror
    )
    QUALIFY row_number() OVER (PARTITION BY side, entityid, versionid_
        ORDER BY cdicode DESC NULLS LAST, gc18 DESC NULLS LAST) = 1
)
SELECT coalesce(h.entityid, m.entityid) AS entityid,
    coalesce(h.versionid_, m.versionid_) AS versionid_,
    CASE WHEN m.side IS NULL THEN 'only_history' WHEN h.side IS NULL THEN 'only_mirror'
        ELSE 'differs' END AS status,
    h.cdicode AS history_cdicode, m.cdicode AS mirror_cdicode,
    h.gc18 AS history_gc18, m.gc18 AS mirror_gc18
FROM (SELECT * FROM chosen WHERE side = 'history') AS h
FULL JOIN (SELECT * FROM chosen WHERE side = 'mirror') AS m
    ON h.entityid IS NOT DISTINCT FROM m.entityid AND h.versionid_ IS NOT DISTINCT FROM m.versionid_
WHERE h.side IS NULL OR m.side IS NULL
    OR h.cdicode IS DISTINCT FROM m.cdicode OR h.gc18 IS DISTINCT FROM m.gc18
