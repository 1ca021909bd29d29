"""Deduplication to the latest record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the entire row, including nulls, with the greatest `order_by` for each key.

    `order_by` must be non-null and unique within a key. A null key is treated like any other.

    Spark applies the top-1 window limit both before and after the shuffle, so every task reduces a
    key to one row, however many versions it has. Selecting the entire row is cheaper than
    aggregating each column separately, and columns that the caller drops are never read.
    """
    latest_first = Window.partitionBy(*keys).orderBy(*map(desc, order_by))
    ranked = df.withColumn("_recency", row_number().over(latest_first))
    return ranked.filter("_recency = 1").drop("_recency")
