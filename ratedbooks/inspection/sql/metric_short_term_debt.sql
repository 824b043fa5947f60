SELECT entityid, financialid, statementid, shorttermbankingdebt
FROM ledger_metrics
WHERE shorttermbankingdebt IS NOT NULL
