SELECT entityid, financialid, statementid, tradepayables
FROM ledger_metrics
WHERE tradepayables IS NOT NULL
