"""Data quality checks and lineage queries for the report and its sources."""
