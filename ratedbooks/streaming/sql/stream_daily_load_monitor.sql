SELECT source, CAST(sourcepopulateddate_ AS DATE) AS load_day, count(*) AS row_count,
    count(*) FILTER (bad_id) AS bad_id_rows, min(sourcepopulateddate_) AS first_load,
    max(sourcepopulateddate_) AS last_load
FROM (
    SELECT 'rating_scenario' AS source, sourcepopulateddate_, borrower IS NULL AS bad_id
    FROM decoded_ratings
    UNION ALL
    SELECT 'balance_line', sourcepopulateddate_, financialid IS NULL FROM history_lines
    UNION ALL
    SELECT 'statement_version', sourcepopulateddate_, borrower IS NULL OR set_number IS NULL
    FROM typed_statements
)
GROUP BY ALL
