-- The dated lines of each statement's last-loaded version, with the time of that last load.
SELECT *, max(sourcepopulateddate_) OVER statement AS last_loaded_at
FROM history_lines
WHERE financialid IS NOT NULL AND statementid IS NOT NULL AND versionid_ IS NOT NULL
    AND sourcepopulateddate_ IS NOT NULL
WINDOW statement AS (
    PARTITION BY financialid, statementid ORDER BY sourcepopulateddate_ DESC, versionid_ DESC)
QUALIFY versionid_ = first_value(versionid_) OVER statement
