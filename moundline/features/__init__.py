"""Transformations from raw deliveries to cleaned pitches and model features."""
