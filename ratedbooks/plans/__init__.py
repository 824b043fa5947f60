"""DataFrame plans for the report: ratings, ledger, statements and output layouts."""
