"""Silver layer: hashed, cleaned and deduplicated trips, and the zone lookup with its history."""
