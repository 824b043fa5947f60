SELECT * FROM statement_version
