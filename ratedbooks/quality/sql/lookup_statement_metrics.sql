SELECT r.*, m.financialid,
    CASE
        WHEN (r.metric IN (SELECT metric FROM account_map)) IS NOT TRUE THEN 'unknown_metric'
        WHEN m.financialid IS NULL THEN 'no_statement'
        WHEN v.amount IS NULL THEN 'no_lines'
        ELSE 'found'
    END AS status,
    v.amount
FROM metric_request AS r
LEFT JOIN ledger_metrics AS m ON m.entityid = r.entityid AND m.statementid = r.statementid
LEFT JOIN rated_metric_values AS v
    ON v.entityid = r.entityid AND v.statementid = r.statementid AND v.metric = r.metric
