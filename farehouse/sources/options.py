"""Reader options shared by several sources."""

# A corrupt or missing file must fail the load, regardless of the session defaults.
STRICT_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}

# RFC 4180 quoting. Short rows are padded with nulls, extra fields are dropped, and values that cannot
# be parsed as their type become null. The row itself is always kept.
CSV_OPTIONS = {"encoding": "UTF-8", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
