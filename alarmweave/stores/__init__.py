"""Incrementally maintained tables. Applying a batch is always idempotent."""
