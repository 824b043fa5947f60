-- The ledger version loaded last before each cutoff.
SELECT financialid, statementid, cutoff, versionid_, sourcepopulateddate_ AS loaded_at
FROM (SELECT DISTINCT financialid, statementid, cutoff FROM listed_by_any_rating)
JOIN (SELECT DISTINCT financialid, statementid, versionid_, sourcepopulateddate_ FROM history_lines)
    USING (financialid, statementid)
WHERE sourcepopulateddate_ < cutoff
QUALIFY row_number() OVER (PARTITION BY financialid, statementid, cutoff
    ORDER BY sourcepopulateddate_ DESC, versionid_ DESC NULLS LAST) = 1
