SELECT * FROM balance_line WHERE accountid IN (SELECT accountid FROM account_map)
