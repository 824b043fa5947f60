SELECT *
FROM latest_metric_values PIVOT (sum(amount) FOR metric IN (
    'inventory', 'nettradereceivables', 'tradepayables', 'totalbankingdebt', 'shorttermbankingdebt',
    'longtermbankingdebt', 'balancedividendspayable', 'interestexpense'))
