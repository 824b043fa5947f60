"""Change history queries for statements, ledgers, customers and report runs."""
