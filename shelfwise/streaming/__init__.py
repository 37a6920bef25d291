"""Structured Streaming feeds over the loan and patron-activity tables."""
