SELECT r.review_id, c.*
FROM review_request AS r JOIN entity_version AS c ON c.entityid = r.entityid
WHERE r.entityversion IS NULL OR r.entityversion = c.versionid_
