"""Structured Streaming jobs over the live feed. None of them drops late data."""
