"""Spend analyses on the loaded tables.

The functions take DataFrames with the schemas of the stored tables, so they work on both
`Warehouse` tables and DataFrames computed directly from the feeds.
"""
