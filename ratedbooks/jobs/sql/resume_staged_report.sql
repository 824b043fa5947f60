SELECT *, stage_no <= 4 AS reused
FROM (
    SELECT 'latest_approved_rating' AS stage, 1 AS stage_no, count(*) AS row_count
    FROM latest_approved_rating
    UNION ALL SELECT 'statement_perimeter', 2, count(*) FROM statement_perimeter
    UNION ALL SELECT 'asof_balance_version', 3, count(*) FROM asof_balance_version
    UNION ALL SELECT 'ledger_metrics', 4, count(*) FROM ledger_metrics
    UNION ALL SELECT 'asof_statements', 5, count(*) FROM asof_statements
    UNION ALL SELECT 'capital_change', 6, count(*) FROM capital_change
    UNION ALL SELECT 'report_detail', 7, count(*) FROM report_detail
    UNION ALL SELECT 'report_export', 8, count(*) FROM report_export
)
