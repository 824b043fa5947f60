WITH runs AS (
    SELECT * EXCLUDE (cdicode, inventory_once, reference_date)
    FROM detail_by_run
    WHERE pkid_ IS NOT NULL AND run_date IN (DATE '2022-03-31', DATE '2022-08-05')
), differing AS (
    SELECT pkid_, name
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM runs)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (run_date, pkid_))))
    GROUP BY ALL
    HAVING count(DISTINCT [value]) = 2
)
SELECT pkid_,
    CASE WHEN count(*) = 2 THEN 'changed' WHEN max(run_date) = DATE '2022-08-05' THEN 'added'
        ELSE 'removed' END AS change,
    last(entityid ORDER BY run_date) AS entityid, last(fnc_year ORDER BY run_date) AS fnc_year,
    changed_columns,
    max(totalbankingdebt) FILTER (run_date = DATE '2022-03-31') AS old_debt,
    max(totalbankingdebt) FILTER (run_date = DATE '2022-08-05') AS new_debt
FROM runs
LEFT JOIN (
    SELECT pkid_, string_agg(name, ',' ORDER BY name) AS changed_columns FROM differing GROUP BY ALL
) USING (pkid_)
GROUP BY pkid_, changed_columns
HAVING count(*) = 1 OR changed_columns IS NOT NULL
