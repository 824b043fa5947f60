SELECT pkid_, run_date, '20210930' AS reference_date FROM reported_versions
