"""Tillhouse: a retail dimensional warehouse built, refreshed and analysed with PySpark."""

__version__ = "0.1.0"
