"""Writers for partitioned output, plain text, and Parquet tables that support upserts."""
