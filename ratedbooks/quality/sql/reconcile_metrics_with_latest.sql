SELECT entityid, financialid, statementid, metric, r.amount AS rated_amount,
    l.amount AS latest_amount, l.amount - r.amount AS difference
FROM rated_metric_values AS r
LEFT JOIN latest_metric_values AS l USING (financialid, statementid, metric)
WHERE r.amount IS DISTINCT FROM l.amount
