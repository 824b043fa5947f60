SELECT entityid, approveddate, financialcontext,
    CASE
        WHEN borrower IS NULL THEN 'bad_borrower_id'
        WHEN financialid IS NULL THEN 'bad_financial_set'
        WHEN entityversion IS NULL THEN 'bad_customer_version'
        WHEN len(statementids) = 0 THEN 'no_statements'
        WHEN regexp_matches(statement_list, '(^|;)[^0-9;]') THEN 'unreadable_items'
    END AS fault
FROM ratings_by_run
WHERE run_date = DATE '2022-08-05' AND fault IS NOT NULL
