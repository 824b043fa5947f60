SELECT entityid, financialid, statementid, interestexpense
FROM ledger_metrics
WHERE interestexpense IS NOT NULL
