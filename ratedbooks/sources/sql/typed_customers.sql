-- Customer versions with integer ids.
SELECT *,
    try_cast(regexp_extract(entityid, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT)
        AS borrower
FROM entity_version
