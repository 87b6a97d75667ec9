"""Readers and writers for Parquet tables, CSV directories and shared scratch space."""
