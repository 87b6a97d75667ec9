"""Boosted-tree classifiers for pitch zone and pitch type, and their evaluation."""
