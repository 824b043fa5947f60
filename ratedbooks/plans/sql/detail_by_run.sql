-- The detail layout of each run, beside what the compact layout shows differently.
WITH filled AS (
    SELECT run_date, pkid_,
        CAST(coalesce(COLUMNS('^inventory|trade|bankingdebt|^balancedividends'), 0)
            AS DECIMAL(19, 2))
    FROM annual_by_run LEFT JOIN metrics_at_cutoffs USING (financialid, statementid, cutoff)
)
SELECT a.run_date, a.pkid_, a.cdicode, f.inventory AS inventory_once,
    coalesce(a.cdicode, '') AS cdi, a.gc18 AS afm, a.customer_entityid AS entityid,
    a.customer_entityid || '|' || a.entityversion AS entityid2, a.financialid,
    try_cast(a.statementid AS BIGINT) AS statementid, a.analyst,
    CAST(a.statementyear AS VARCHAR) AS fnc_year,
    CASE WHEN a.statementdatekey_ BETWEEN 10000000 AND 99999999
        THEN strftime(try_strptime(CAST(a.statementdatekey_ AS VARCHAR), '%Y%m%d'), '%Y%m%d')
    END AS publish_date,
    strftime(a.approveddate, '%Y%m%d') AS approveddate,
    strftime(a.run_date, '%Y%m%d') AS reference_date,
    m.netfixedassets, f.inventory_per_load AS inventory, f.nettradereceivables, m.csh,
    m.totalassets, m.eqty, m.commonsharecapital, m.sharepremium, f.tradepayables,
    f.totalbankingdebt, f.shorttermbankingdebt, f.longtermbankingdebt, m.totalliabilities,
    m.sales_revenue, m.grossprofit, m.ebitda, m.profitbeforetax, m.nt_incm, m.workingcapital,
    m.flowsoperationalactivity, m.flowsinvestmentactivity, m.flowsfinancingactivity,
    c.chgcommonsharecapital_chgsharepremium, f.balancedividendspayable, m.grossprofitmargin,
    m.netprofitmargin, m.ebitdamargin, r.totalbankingdebttoebitda, r.netbankingdebttoebitda,
    m.totalliabilitiestototalequity, m.returnonassets, m.returnonequity, r.interestcoverage,
    m.currentratio, m.quickratio, m.gdwill, m.ebit
FROM annual_by_run AS a
JOIN measures_by_run AS m ON m.run_date = a.run_date AND m.pkid_ IS NOT DISTINCT FROM a.pkid_
JOIN ratios_by_run AS r ON r.run_date = a.run_date AND r.pkid_ IS NOT DISTINCT FROM a.pkid_
JOIN filled AS f ON f.run_date = a.run_date AND f.pkid_ IS NOT DISTINCT FROM a.pkid_
LEFT JOIN capital_by_run AS c ON c.run_date = a.run_date AND c.pkid_ IS NOT DISTINCT FROM a.pkid_
    AND c.entityid = a.entityid AND c.financialid = a.financialid AND c.statementid = a.statementid
