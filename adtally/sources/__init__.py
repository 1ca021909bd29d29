"""Readers for feeds stored as Parquet tables or as raw files from the networks."""
