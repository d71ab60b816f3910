"""Preprocessing, candidate model training, model versioning and promotion."""
