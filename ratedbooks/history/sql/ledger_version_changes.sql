WITH balances AS (
    SELECT financialid, statementid, versionid_, accountid, sum(DISTINCT amount) AS amount
    FROM keyed_lines GROUP BY ALL
), steps AS (
    SELECT *,
        lag(versionid_) OVER (PARTITION BY financialid, statementid ORDER BY versionid_)
            AS previous_version
    FROM (SELECT DISTINCT financialid, statementid, versionid_ FROM balances)
    QUALIFY previous_version IS NOT NULL
), earlier AS (
    SELECT s.*, accountid, amount AS old_amount
    FROM steps AS s JOIN balances AS b ON b.financialid = s.financialid
        AND b.statementid = s.statementid AND b.versionid_ = s.previous_version
), later AS (
    SELECT s.*, accountid, amount AS new_amount
    FROM steps AS s JOIN balances USING (financialid, statementid, versionid_)
)
SELECT financialid, statementid, versionid_, accountid, previous_version,
    CASE WHEN old_amount IS NULL THEN 'added' WHEN new_amount IS NULL THEN 'removed'
        ELSE 'changed' END AS change,
    old_amount, new_amount
FROM earlier
FULL JOIN later USING (financialid, statementid, versionid_, previous_version, accountid)
WHERE old_amount IS DISTINCT FROM new_amount
