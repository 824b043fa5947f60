-- The movement in capital from each statement's predecessor.
SELECT run_date, pkid_, entityid, financialid, statementid, statementyear, statementmonths,
    commonsharecapital,
    earlier.capital AS prev_commonsharecapital,
    CAST(round(commonsharecapital, 2) - round(earlier.capital, 2) AS DECIMAL(19, 2))
        AS chg_commonsharecapital,
    sharepremium,
    earlier.premium AS prev_sharepremium,
    CAST(round(sharepremium, 2) - round(earlier.premium, 2) AS DECIMAL(19, 2)) AS chg_sharepremium,
    CAST(chg_commonsharecapital + chg_sharepremium AS DECIMAL(19, 2))
        AS chgcommonsharecapital_chgsharepremium
FROM (
    SELECT *, lag({'capital': commonsharecapital, 'premium': sharepremium}) OVER (
        PARTITION BY run_date, entityid, financialid
        ORDER BY statementyear NULLS LAST, try_cast(statementid AS BIGINT) NULLS LAST,
            pkid_ NULLS LAST) AS earlier
    FROM statements_by_run
)
