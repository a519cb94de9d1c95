"""Structured Streaming jobs that keep tables up to date as files land.

Trips can arrive months late or with timestamps that are years off, so no job uses a watermark: one bad
future timestamp would mark every valid row as late. State bounded by the number of time windows is kept
in Spark's state store. State that grows with trip volume is kept in partitioned tables, from which each
micro-batch reads only the affected months.
"""
