"""Diagnostic queries that apply each report rule in isolation, for debugging incorrect values.

They run the same functions and operators as the report on full tables, and return the inputs
alongside the results.
"""
