SELECT CAST(date_trunc('month', approveddate) AS DATE) AS approval_month,
    CASE
        WHEN approveddate IS NULL THEN 'not_approved'
        WHEN approveddate < TIMESTAMP '2021-01-06' THEN 'before_window'
        WHEN approveddate >= TIMESTAMP '2022-08-06' THEN 'after_window'
        WHEN isdeleted_ IS NOT FALSE THEN 'deleted'
        WHEN islatestapprovedscenario IS NOT TRUE THEN 'not_latest'
        WHEN isprimary IS NOT TRUE THEN 'not_primary'
        WHEN modelid IS DISTINCT FROM 'FA_FIN' THEN 'other_model'
        WHEN has_context IS NOT TRUE THEN 'bad_context'
        ELSE 'eligible'
    END AS outcome,
    count(*) AS ratings, count(DISTINCT entityid) AS borrowers
FROM decoded_ratings
GROUP BY ALL
