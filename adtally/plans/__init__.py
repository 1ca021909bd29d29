"""Pipelines that load raw feeds into warehouse tables and build the unified fact table from them.

Each module has three layers: DataFrame transformations that define the business rules, a `load_*`
job that applies them to a warehouse for a date range, and `(spark, data_dir)` entry points that
run the job against a new warehouse and return the stored result.
"""
