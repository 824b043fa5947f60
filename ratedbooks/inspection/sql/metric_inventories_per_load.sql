SELECT entityid, financialid, statementid, inventory_per_load
FROM ledger_metrics
WHERE inventory_per_load IS NOT NULL
