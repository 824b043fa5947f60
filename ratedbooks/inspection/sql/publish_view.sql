SELECT pkid_, financialid, statementid, statementyear FROM annual_statements
