-- Statement versions with integer ids; of two versions, the one with the higher recency is later.
SELECT *,
    try_cast(regexp_extract(entityid, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT)
        AS borrower,
    try_cast(regexp_extract(financialid, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT)
        AS set_number,
    dense_rank() OVER (ORDER BY
        sourcepopulateddate_ NULLS FIRST, versionid_ NULLS FIRST, pkid_ NULLS FIRST,
        entityid NULLS FIRST, financialid NULLS FIRST, statementid NULLS FIRST,
        statementyear NULLS FIRST, statementmonths NULLS FIRST, statementdatekey_ NULLS FIRST,
        analyst NULLS FIRST, netfixedassets NULLS FIRST, cashandequivalents NULLS FIRST,
        totalassets NULLS FIRST, totequityreserves NULLS FIRST, commonsharecapital NULLS FIRST,
        sharepremium NULLS FIRST, totalliabilities NULLS FIRST, salesrevenues NULLS FIRST,
        grossprofit NULLS FIRST, ebitda NULLS FIRST, profitbeforetax NULLS FIRST,
        netprofit NULLS FIRST, workingcapital NULLS FIRST, dcfcffrmoperact NULLS FIRST,
        dcfcffrominvestact NULLS FIRST, dcfcffromfinact NULLS FIRST, grossprofitmargin NULLS FIRST,
        netprofitmargin NULLS FIRST, ebitdamargin NULLS FIRST, debttoequity NULLS FIRST,
        returnonassets NULLS FIRST, returnontoteqres NULLS FIRST, currentratio NULLS FIRST,
        quickratio NULLS FIRST, goodwill NULLS FIRST, ebit NULLS FIRST, longtermdebt NULLS FIRST,
        dividendspayable NULLS FIRST, interestcoverage NULLS FIRST) AS recency
FROM statement_version
