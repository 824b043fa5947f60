SELECT entityid AS borrower, approveddate AS approved_at, DATE '2022-08-05' AS ref_date
FROM latest_approved_rating
