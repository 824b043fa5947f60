WITH cutoffs AS (
    SELECT financialid, unnest(statementids) AS statementid, sourcepopulateddate_ AS cutoff,
        'rated' AS disposition
    FROM decoded_ratings
    WHERE approveddate IS NOT NULL AND NOT isdeleted_ AND has_context AND borrower IS NOT NULL
    UNION
    SELECT financialid, statementid, TIMESTAMP 'infinity', 'current' FROM history_lines
),
picked AS (
    SELECT financialid, statementid, versionid_, disposition
    FROM cutoffs
    JOIN (SELECT DISTINCT financialid, statementid, versionid_, sourcepopulateddate_ FROM history_lines)
        USING (financialid, statementid)
    WHERE sourcepopulateddate_ < cutoff
    QUALIFY row_number() OVER (PARTITION BY financialid, statementid, cutoff
        ORDER BY sourcepopulateddate_ DESC, versionid_ DESC NULLS LAST) = 1
),
needed AS (
    SELECT financialid, statementid, versionid_, max(disposition) AS disposition
    FROM picked
    GROUP BY ALL
)
SELECT l.financialid, l.statementid, l.versionid_, coalesce(disposition, 'archived') AS disposition,
    count(*) AS line_count
FROM history_lines AS l
LEFT JOIN needed AS n ON n.financialid = l.financialid AND n.statementid = l.statementid
    AND n.versionid_ IS NOT DISTINCT FROM l.versionid_
GROUP BY ALL
