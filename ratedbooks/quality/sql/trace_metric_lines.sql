SELECT request_id, count(accountid) AS total_lines,
    count(accountid) FILTER (NOT in_time) AS late_lines,
    count(accountid) FILTER (in_time AND NOT in_version) AS other_version_lines,
    count(DISTINCT (accountid, amount)) FILTER (in_time AND in_version) AS counted_lines,
    count(accountid) FILTER (in_time AND in_version) - counted_lines AS collapsed_lines
FROM (
    SELECT r.request_id, l.accountid, l.amount,
        (l.sourcepopulateddate_ < v.cutoff) IS TRUE AS in_time,
        (l.versionid_ = v.max_versionid_) IS TRUE AS in_version
    FROM metric_request AS r
    JOIN asof_balance_version AS v ON v.entityid = r.entityid AND v.statementid = r.statementid
    LEFT JOIN (SELECT * FROM history_lines JOIN account_map USING (accountid)) AS l
        ON l.financialid = v.financialid AND l.statementid = v.statementid AND l.metric = r.metric
    WHERE r.metric IN (SELECT metric FROM account_map)
)
GROUP BY request_id
