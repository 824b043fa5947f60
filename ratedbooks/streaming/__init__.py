"""Structured Streaming jobs that incrementally update tables from the history feeds.

Rows can arrive months late and must still be processed, so no job uses a watermark. State bounded
by the result size is kept in Spark's state store. State that grows with a feed is kept in tables
that are pruned on read.
"""
