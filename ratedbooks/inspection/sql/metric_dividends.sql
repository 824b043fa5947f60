SELECT entityid, financialid, statementid, balancedividendspayable
FROM ledger_metrics
WHERE balancedividendspayable IS NOT NULL
