"""Batch jobs that read input folders, apply transformations and write tables."""
