SELECT pkid_, entityid, financialid, statementid, statementyear, prev_commonsharecapital,
    prev_sharepremium
FROM capital_change
