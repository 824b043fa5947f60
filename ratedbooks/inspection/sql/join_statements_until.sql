SELECT pkid_, s.entityid, s.financialid, s.statementid, versionid_, sourcepopulateddate_, cutoff
FROM typed_statements AS s
JOIN (SELECT DISTINCT * FROM statement_perimeter) AS p
    ON s.entityid = p.entityid AND s.set_number = p.financialid AND s.statementid = p.statementid
WHERE sourcepopulateddate_ <= cutoff
