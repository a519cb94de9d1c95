"""Compact summaries of the trips table: sketches, heavy hitters and a weighted sample."""
