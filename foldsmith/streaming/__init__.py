"""Structured Streaming versions of scoring, monitoring and incremental model training."""
