SELECT financialid, statementid, count(DISTINCT versionid_) AS versions,
    max(versionid_) AS highest_version, max(versionid_) FILTER (is_last) AS last_loaded_version,
    max(sourcepopulateddate_) AS last_loaded_at,
    count(DISTINCT versionid_) FILTER (is_last) AS tied_versions
FROM (
    SELECT *, sourcepopulateddate_
        = max(sourcepopulateddate_) OVER (PARTITION BY financialid, statementid) AS is_last
    FROM history_lines
    WHERE financialid IS NOT NULL AND statementid IS NOT NULL AND versionid_ IS NOT NULL
        AND sourcepopulateddate_ IS NOT NULL
)
GROUP BY financialid, statementid
HAVING last_loaded_version < highest_version OR tied_versions > 1
