-- The distinct statements that any qualifying rating lists.
SELECT DISTINCT entityid, financialid, unnest(statementids) AS statementid, approveddate,
    sourcepopulateddate_ AS cutoff
FROM decoded_ratings
WHERE qualifies AND borrower IS NOT NULL AND financialid IS NOT NULL
