-- The typed latest ledger.
SELECT * EXCLUDE (ledger, multiplier) FROM typed_ledgers WHERE ledger = 'latest'
