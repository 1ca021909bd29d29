"""Skew-tolerant joins, for when a single key may hold most rows of the larger side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from adtally.operators.sizing import repartition_by_keys, estimate_num_partitions
from adtally.storage.scratch import materialize

HOT_KEY_ROWS_SETTING = "spark.adtally.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
_HOT_KEY_SAMPLE_COUNT = 100


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join to a lookup or aggregate of any size, letting Spark split skewed partitions.

    Spark broadcasts the lookup if its size is under the session's threshold. Above that, adaptive
    execution splits a skewed partition only if no other operator shares the join's shuffles, as an
    adjacent aggregation on the same keys would. Also joining on the hash of the keys keeps the
    shuffles separate without changing the result.

    The column order of `facts` is preserved. Join keys must have the same type on both sides.
    """
    fact_types = dict(facts.dtypes)
    lookup_types = dict(lookup.dtypes)
    for key in keys:
        if fact_types[key] != lookup_types[key]:
            raise TypeError(
                f"{key} is {fact_types[key]} but {lookup_types[key]} in the lookup"
            )
    left, right = (df.withColumn("_key_hash", F.hash(*keys)) for df in (facts, lookup))
    joined = left.join(right, ["_key_hash", *keys], how).drop("_key_hash")
    return joined.select(*dict.fromkeys([*facts.columns, *joined.columns]))


def hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of `key` with too many rows for one task, estimated from a sample.

    The result only selects an execution strategy: an undetected hot key is still fully processed.
    """
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _HOT_KEY_SAMPLE_COUNT / threshold)
    sample_counts = (
        df.select(key).dropna().sample(fraction, seed=0).groupBy(key).count()
    )
    return materialize(
        sample_counts.filter(col("count") >= threshold * fraction).select(key)
    )


def split_by_hot_keys(
    df: DataFrame, key: str, hot_keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with regular keys (including null) and rows with hot keys."""
    return join_lookup(df, hot_keys_df, [key], "left_anti"), join_lookup(
        df, hot_keys_df, [key], "left_semi"
    )


def join_skewed(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    hot_keys_df: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join skewed facts to a lookup with one row per key.

    Hot-key facts stay spread across tasks and join only their own lookup rows via `join_lookup`.
    The rest are left partitioned by the key, which a downstream aggregation can reuse. `facts` is
    counted first so that the partition count scales with the input and task size stays bounded.
    """
    num_partitions = estimate_num_partitions(facts.sparkSession, facts.count())
    if hot_keys_df.isEmpty():
        return repartition_by_keys(facts, num_partitions, key).join(lookup, key, how)
    regular, skewed = split_by_hot_keys(facts, key, hot_keys_df)
    skewed_result = join_lookup(
        skewed, materialize(split_by_hot_keys(lookup, key, hot_keys_df)[1]), [key], how
    )
    return (
        repartition_by_keys(regular, num_partitions, key)
        .join(lookup, key, how)
        .unionByName(skewed_result)
    )
