"""Classifier families, tuning, feature importance and model persistence, built on MLlib."""
