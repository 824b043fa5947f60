SELECT r.review_id, d.*
FROM review_request AS r JOIN report_detail AS d ON d.entityid = r.entityid
WHERE (r.entityversion IS NULL OR d.entityid2 = r.entityid || '|' || r.entityversion)
    AND (r.publish_date IS NULL OR d.publish_date = r.publish_date)
