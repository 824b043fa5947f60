"""Warehouse readers, and writers that store results as tables, files and views."""
