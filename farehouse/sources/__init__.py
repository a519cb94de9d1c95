"""Readers for landed files, publisher folders and the raw input tables."""
