SELECT *, concat_ws('|', entityid, versionid_) AS entityid2, coalesce(cdicode, '') AS cdi
FROM entity_version
