SELECT s.pkid_, s.ebitda, m.totalbankingdebt, r.totalbankingdebttoebitda
FROM reported_versions AS s
LEFT JOIN ledger_metrics AS m USING (entityid, financialid, statementid)
JOIN credit_ratios AS r ON r.pkid_ IS NOT DISTINCT FROM s.pkid_
