"""Pitch-by-pitch baseball data on Spark: ingestion, cleaning, features, models and reports."""

__version__ = "0.1.0"
