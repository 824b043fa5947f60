-- One row per rated statement and metric, also where the metric is null.
SELECT *
FROM (SELECT * EXCLUDE (inventory_per_load) FROM ledger_metrics)
UNPIVOT INCLUDE NULLS (
    amount FOR metric IN (COLUMNS(* EXCLUDE (entityid, financialid, statementid))))
