-- The stored figures of every distinct statement version, in cents under their published names.
SELECT DISTINCT recency, netfixedassets, cashandequivalents AS csh, totalassets,
    totequityreserves AS eqty, commonsharecapital, sharepremium, totalliabilities,
    salesrevenues AS sales_revenue, grossprofit, ebitda, profitbeforetax, netprofit AS nt_incm,
    workingcapital, dcfcffrmoperact AS flowsoperationalactivity,
    dcfcffrominvestact AS flowsinvestmentactivity, dcfcffromfinact AS flowsfinancingactivity,
    grossprofitmargin, netprofitmargin, ebitdamargin, debttoequity AS totalliabilitiestototalequity,
    returnonassets, returnontoteqres AS returnonequity, currentratio, quickratio,
    goodwill AS gdwill, ebit
FROM (
    SELECT recency, CAST(profitbeforetax AS DECIMAL(19, 2)) AS profitbeforetax,
        CAST(coalesce(COLUMNS(* EXCLUDE (pkid_, entityid, financialid, statementid, versionid_,
            statementyear, statementmonths, statementdatekey_, analyst, sourcepopulateddate_,
            borrower, set_number, recency, profitbeforetax)), 0) AS DECIMAL(19, 2))
    FROM typed_statements
)
