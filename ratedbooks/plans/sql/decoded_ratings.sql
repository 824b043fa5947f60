-- Every rating with its context unpacked, and whether it qualifies for a late enough run date.
SELECT *,
    try_cast(regexp_extract(entityid, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT)
        AS borrower,
    split_part(financialcontext, ':', 1) AS set_text,
    try_cast(regexp_extract(set_text, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT)
        AS financialid,
    regexp_extract(financialcontext, ';([^;#]*)#', 1) AS version_text,
    try_cast(regexp_extract(version_text, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT)
        AS entityversion,
    coalesce(
        nullif(regexp_extract(financialcontext, '(?s)^.*#([^:*].*)$', 1), ''), financialcontext)
        AS statement_list,
    [regexp_extract(item, '^[0-9]+') FOR item IN string_split(statement_list, ';')
        IF regexp_matches(item, '^[0-9]')] AS statementids,
    length(financialcontext) > 16 AND financialcontext <> '0:0#0;0#0:#0:0;0:0' AS has_context,
    NOT isdeleted_ AND islatestapprovedscenario AND isprimary AND modelid = 'FA_FIN' AS in_force,
    has_context AND in_force AND approveddate >= TIMESTAMP '2021-01-06' AS qualifies
FROM rating_scenario
