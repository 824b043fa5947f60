SELECT pkid_, 'cdi' AS column_name, entityid2, fnc_year, cdi AS detail_value,
    cdicode AS compact_value
FROM detail_records
WHERE cdicode IS NULL
UNION ALL
SELECT pkid_, 'inventory', entityid2, fnc_year, CAST(inventory AS VARCHAR),
    CAST(inventory_once AS VARCHAR)
FROM detail_records
WHERE inventory <> inventory_once
