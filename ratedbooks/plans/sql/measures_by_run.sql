-- The published figures of each run's statements.
SELECT a.run_date, a.pkid_, a.entityid, a.statementyear, m.* EXCLUDE (recency)
FROM annual_by_run AS a JOIN published_measures AS m USING (recency)
