"""Data quality gates that block invalid writes, and checks that report issues in delivered data."""
