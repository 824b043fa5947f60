SELECT * FROM statement_version WHERE statementmonths = 12
