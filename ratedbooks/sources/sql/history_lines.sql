-- The typed ledger history.
SELECT * EXCLUDE (ledger, multiplier) FROM typed_ledgers WHERE ledger = 'history'
