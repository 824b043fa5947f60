-- The metrics over those lines. The account map serves as a second record of their definitions.
SELECT financialid, statementid, cutoff,
    sum(signed) FILTER (metric = 'inventory') AS inventory,
    sum(signed) FILTER (metric = 'nettradereceivables') AS nettradereceivables,
    sum(signed) FILTER (metric = 'tradepayables') AS tradepayables,
    sum(signed) FILTER (metric = 'totalbankingdebt') AS totalbankingdebt,
    sum(signed) FILTER (metric = 'shorttermbankingdebt') AS shorttermbankingdebt,
    sum(signed) FILTER (metric = 'longtermbankingdebt') AS longtermbankingdebt,
    sum(signed) FILTER (metric = 'balancedividendspayable') AS balancedividendspayable,
    sum(signed) FILTER (metric = 'interestexpense') AS interestexpense,
    sum(signed * loads) FILTER (metric = 'inventory') AS inventory_per_load
FROM (
    SELECT financialid, statementid, cutoff, metric, accountid, factor * amount AS signed,
        count(DISTINCT sourcepopulateddate_) AS loads
    FROM lines_at_cutoffs JOIN account_map USING (accountid)
    GROUP BY ALL
)
GROUP BY ALL
