"""Output storage: atomically written Parquet tables and the shared working directory."""
