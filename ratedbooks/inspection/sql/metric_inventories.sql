SELECT entityid, financialid, statementid, inventory
FROM ledger_metrics
WHERE inventory IS NOT NULL
