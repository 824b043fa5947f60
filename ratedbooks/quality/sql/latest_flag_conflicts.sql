SELECT entityid, modelid,
    CASE
        WHEN flagged = 0 THEN 'none_flagged'
        WHEN newest_flagged < newest_approval THEN 'stale_flag'
        WHEN flagged > 1 THEN 'several_flagged'
    END AS problem,
    ratings, flagged, newest_approval, newest_flagged
FROM (
    SELECT entityid, modelid, count(*) AS ratings,
        count(*) FILTER (islatestapprovedscenario) AS flagged,
        max(approveddate) AS newest_approval,
        max(approveddate) FILTER (islatestapprovedscenario) AS newest_flagged
    FROM (SELECT DISTINCT * FROM rating_scenario)
    WHERE entityid IS NOT NULL AND modelid IS NOT NULL AND approveddate IS NOT NULL
        AND NOT isdeleted_ AND isprimary
    GROUP BY ALL
)
WHERE problem IS NOT NULL
