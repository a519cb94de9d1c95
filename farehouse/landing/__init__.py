"""Ingest files into the landing store, inspect its contents and identify missing data."""
