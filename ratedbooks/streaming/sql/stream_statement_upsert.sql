SELECT *
FROM latest_statement_snapshot
JOIN (SELECT pkid_, min(sourcepopulateddate_) AS first_loaded_at FROM statement_version GROUP BY 1)
    USING (pkid_)
