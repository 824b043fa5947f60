SELECT financialid, statementid, versionid_, lag(versionid_) OVER versions AS previous_version,
    magnitude, lag(magnitude) OVER versions AS previous_magnitude
FROM (
    SELECT financialid, statementid, versionid_, sum(abs(amount)) AS magnitude
    FROM (SELECT DISTINCT financialid, statementid, versionid_, accountid, amount FROM keyed_lines)
    GROUP BY ALL
)
WINDOW versions AS (PARTITION BY financialid, statementid ORDER BY versionid_)
QUALIFY magnitude > 0 AND previous_magnitude > 0
    AND (magnitude >= 100 * previous_magnitude OR previous_magnitude >= 100 * magnitude)
