"""Classifier training, scoring and explanation."""
