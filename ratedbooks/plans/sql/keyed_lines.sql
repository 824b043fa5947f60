-- The history lines that name a statement, a version and an account.
SELECT *
FROM history_lines
WHERE financialid IS NOT NULL AND statementid IS NOT NULL AND versionid_ IS NOT NULL
    AND accountid IS NOT NULL
