SELECT entityid, financialid, statementid, longtermbankingdebt
FROM ledger_metrics
WHERE longtermbankingdebt IS NOT NULL
