"""Warehouse-wide jobs: full refresh, incremental update, publishing and compaction."""
