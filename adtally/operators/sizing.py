"""Shuffle partition sizing based on data volume.

Adaptive execution uses compressed sizes and never exceeds the session's shuffle partition count,
so on its own it lets a task's sorts and hash tables grow with the input.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession

TASK_BYTES_SETTING = "spark.adtally.taskBytes"
DEFAULT_TASK_BYTES = 32 << 20

# Approximate size of a row in a sort or hash table: a few short fields plus per-row overhead.
ROW_BYTES = 64


def estimate_num_partitions(
    spark: SparkSession, row_count: int, text_bytes: int = 0
) -> int | None:
    """Estimate the partitions needed to keep narrow rows and their text within the task byte limit.

    Return None if one task per core is enough, which Spark handles automatically.
    """
    max_task_bytes = int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
    required_partitions = ceil((row_count * ROW_BYTES + text_bytes) / max_task_bytes)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if required_partitions <= min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    ):
        return None
    return max(required_partitions, shuffle_partitions)


def repartition_by_keys(
    df: DataFrame, num_partitions: int | None, *keys: str
) -> DataFrame:
    """Repartition by `keys` ahead of a join, aggregation or window, if `num_partitions` is set."""
    return df.repartition(num_partitions, *keys) if num_partitions else df
