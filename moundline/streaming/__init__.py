"""Structured Streaming jobs that incrementally update tables from deliveries that may arrive out of order."""
