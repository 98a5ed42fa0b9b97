"""Airline on-time analytics on Spark: landing, enrichment and daily delay rollups."""

__version__ = "0.1.0"
