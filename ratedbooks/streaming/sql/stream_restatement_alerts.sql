SELECT DISTINCT r.*, s.pkid_, s.versionid_, s.sourcepopulateddate_ AS restated_at
FROM listed_by_any_rating AS r
JOIN typed_statements AS s
    ON s.entityid = r.entityid AND s.set_number = r.financialid AND s.statementid = r.statementid
WHERE r.approveddate < TIMESTAMP '2022-08-06' AND s.sourcepopulateddate_ > r.cutoff
    AND s.sourcepopulateddate_ <= r.cutoff + INTERVAL 720 HOUR
