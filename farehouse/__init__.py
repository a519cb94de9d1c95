"""A Spark lakehouse for monthly taxi trip files and their slowly changing zone lookup."""

__version__ = "0.1.0"
