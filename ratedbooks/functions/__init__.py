"""Column expressions for ids, dates, money, ratios and rating contexts. All run inside the JVM."""
