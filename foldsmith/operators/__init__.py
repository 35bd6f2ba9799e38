"""Reusable DataFrame transformations for folds, encoding, metrics, registries and reports."""
