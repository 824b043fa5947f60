SELECT source,
    CASE
        WHEN bad_id THEN 'bad_id'
        WHEN missing_key THEN 'missing_key'
        WHEN no_load_time THEN 'no_load_time'
        WHEN bad_date THEN 'bad_date'
        WHEN bad_unit THEN 'bad_unit'
        ELSE 'accepted'
    END AS outcome,
    count(*) AS row_count
FROM (
    SELECT 'rating_scenario' AS source, borrower IS NULL AS bad_id,
        sourcepopulateddate_ IS NULL AS no_load_time
    FROM decoded_ratings
    UNION ALL BY NAME
    SELECT 'balance_line' AS source, financialid IS NULL AS bad_id,
        statementid IS NULL OR versionid_ IS NULL OR accountid IS NULL AS missing_key,
        sourcepopulateddate_ IS NULL AS no_load_time,
        coalesce(originrounding, '') NOT IN ('0', '1', '2') AS bad_unit
    FROM history_lines
    UNION ALL BY NAME
    SELECT 'statement_version' AS source, borrower IS NULL OR set_number IS NULL AS bad_id,
        pkid_ IS NULL OR statementid IS NULL OR versionid_ IS NULL AS missing_key,
        sourcepopulateddate_ IS NULL AS no_load_time,
        statementdatekey_ IS NOT NULL AND (statementdatekey_ NOT BETWEEN 10000000 AND 99999999
            OR try_strptime(CAST(statementdatekey_ AS VARCHAR), '%Y%m%d') IS NULL) AS bad_date
    FROM typed_statements
    UNION ALL BY NAME
    SELECT 'entity_version' AS source, borrower IS NULL AS bad_id, versionid_ IS NULL AS missing_key
    FROM typed_customers
)
GROUP BY ALL
