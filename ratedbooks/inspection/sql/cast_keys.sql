SELECT pkid_, versionid_, entityid, financialid, statementid, borrower AS entityid_int,
    set_number AS financialid_int,
    try_cast(regexp_extract(statementid, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT)
        AS statementid_int
FROM typed_statements
