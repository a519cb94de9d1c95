"""Bronze: landed rows as they came, typed, stamped and partitioned by file month."""
