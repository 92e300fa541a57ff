"""Readers for the Parquet tables and the delimited text exports."""
