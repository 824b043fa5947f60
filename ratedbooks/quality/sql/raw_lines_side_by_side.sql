WITH questions AS (
    SELECT DISTINCT entityid, statementid, metric, financialid
    FROM metric_request JOIN statement_perimeter USING (entityid, statementid)
),
copies AS (
    SELECT entityid, statementid, metric, financialid, accountid, versionid_, originrounding,
        originbalance, sourcepopulateddate_, amount,
        count(*) FILTER (ledger = 'history') AS history_copies,
        count(*) FILTER (ledger = 'latest') AS latest_copies
    FROM questions
    JOIN account_map USING (metric)
    JOIN typed_ledgers USING (financialid, statementid, accountid)
    GROUP BY ALL
)
SELECT *, EXISTS (
    SELECT 1 FROM pinned_balance_lines AS p
    WHERE p.entityid = c.entityid AND p.statementid = c.statementid AND p.accountid = c.accountid
        AND p.versionid_ = c.versionid_ AND p.sourcepopulateddate_ = c.sourcepopulateddate_
        AND p.originrounding IS NOT DISTINCT FROM c.originrounding
        AND p.originbalance IS NOT DISTINCT FROM c.originbalance
) AS pinned
FROM copies AS c
