WITH history AS (
    SELECT financialid, statementid, accountid, sum(DISTINCT amount) AS history_amount
    FROM (
        SELECT * FROM keyed_lines
        WHERE sourcepopulateddate_ IS NOT NULL
        QUALIFY versionid_ = first_value(versionid_) OVER (PARTITION BY financialid, statementid
            ORDER BY sourcepopulateddate_ DESC, versionid_ DESC)
    )
    GROUP BY ALL
), latest AS (
    SELECT financialid, statementid, accountid, sum(DISTINCT amount) AS latest_amount
    FROM latest_lines
    WHERE financialid IS NOT NULL AND statementid IS NOT NULL AND accountid IS NOT NULL
    GROUP BY ALL
)
SELECT financialid, statementid, accountid,
    CASE
        WHEN latest_amount IS NULL THEN 'only_history'
        WHEN history_amount IS NULL THEN 'only_latest'
        ELSE 'differs'
    END AS status,
    history_amount, latest_amount
FROM history FULL JOIN latest USING (financialid, statementid, accountid)
WHERE history_amount IS DISTINCT FROM latest_amount
