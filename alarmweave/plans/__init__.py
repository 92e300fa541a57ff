"""Batch analyses. Each is a DataFrame transformation paired with a query that reads its inputs from a data directory."""
