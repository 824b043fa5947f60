SELECT entityid, financialid, statementid, totalbankingdebt
FROM ledger_metrics
WHERE totalbankingdebt IS NOT NULL
