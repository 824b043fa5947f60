SELECT financialid, statementid, count(*) AS ratings, count(DISTINCT borrower) AS borrowers,
    min(approveddate) AS first_approved, max(approveddate) AS last_approved
FROM (SELECT DISTINCT *, unnest(statementids) AS statementid FROM decoded_ratings)
WHERE approveddate IS NOT NULL AND NOT isdeleted_ AND has_context
    AND borrower IS NOT NULL AND financialid IS NOT NULL
GROUP BY ALL
