SELECT entityid, financialid, statementid, nettradereceivables
FROM ledger_metrics
WHERE nettradereceivables IS NOT NULL
