"""Parquet tables that follow the write-audit-publish pattern."""
