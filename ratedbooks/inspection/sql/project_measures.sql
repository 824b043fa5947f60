SELECT s.pkid_, s.versionid_, m.* EXCLUDE (recency)
FROM typed_statements AS s JOIN published_measures AS m USING (recency)
