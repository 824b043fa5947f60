"""Models trained on financial statements with Spark and applied as column expressions."""
