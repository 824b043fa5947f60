-- Both ledgers, with integer set ids and scaled amounts.
SELECT * REPLACE (
    try_cast(regexp_extract(financialid, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT)
        AS financialid),
    CAST(coalesce(round(originbalance, 2) * multiplier, 0) AS DECIMAL(38, 2)) AS amount
FROM (
    SELECT 'history' AS ledger, * FROM balance_line
    UNION ALL SELECT 'latest', * FROM balance_latest
)
LEFT JOIN (VALUES ('0', 1), ('1', 1000), ('2', 100000)) AS units(originrounding, multiplier)
    USING (originrounding)
