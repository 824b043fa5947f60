SELECT accountid, count(*) AS line_count, count(DISTINCT financialid) AS financial_sets,
    count(*) - count(originbalance) AS null_balances,
    count(*) FILTER (originbalance < 0) AS negative_balances,
    count(*) FILTER (originbalance <> 0 AND coalesce(originrounding, '') NOT IN ('0', '1', '2'))
        AS zeroed_lines,
    (SELECT count(*) FROM account_map AS m WHERE m.accountid = l.accountid) AS metrics,
    max(sourcepopulateddate_) AS last_loaded_at
FROM history_lines AS l
GROUP BY accountid
