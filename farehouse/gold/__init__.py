"""Gold layer: dimension and trip fact tables for analytics."""
