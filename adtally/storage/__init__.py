"""Storage layer: partitioned Parquet tables and shared scratch space."""
