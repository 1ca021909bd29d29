"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, xxhash64

from adtally.storage.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet dataset `<name>.parquet` from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and delete its shuffle files, which may hold the entire corpus."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition by `keys` into the configured number of shuffle partitions.

    The explicit count stops AQE from coalescing partitions that are small but costly to process.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *keys)


def repartition_round_robin(df: DataFrame, group_id_col: str) -> DataFrame:
    """Assign equally sized groups, numbered from 0, to partitions in round-robin order.

    Like `repartition_by_keys`, but avoids the skew that hashing the group ids would cause.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(num_partitions, group_id_col)


def nest_columns(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct and add `extra_cols`, avoiding name collisions."""
    aliased_cols = (value.alias(name) for name, value in extra_cols.items())
    return df.select(struct("*").alias("row"), *aliased_cols)


def unnest_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the `row` struct and append `extra_cols`, which replace fields of the same name."""
    extra_names = {name.lower() for name in extra_cols}
    field_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_names
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in field_names), *extra_cols
    )


def build_row_key(id_col: str, *content_cols: str) -> Column:
    """Build a key that distinguishes rows with null or duplicate ids. Sorts by `id`, nulls last."""
    return struct(
        isnull(id_col).alias("unnamed"),
        col(id_col).alias("id"),
        xxhash64(*content_cols).alias("content"),
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per key. Map-side deduplication prevents skew from hot keys."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def with_offsets(
    df: DataFrame,
    group_col: str,
    bucket_col: str,
    order_cols: Sequence[Column | str],
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the exclusive prefix sum of `weight` within each group.

    Rows are ordered by `bucket_col`, then `order_cols`. Each window covers one bucket or the
    per-bucket totals, never an entire group's rows. `df` is read twice, so it should be
    materialized.
    """

    def exclusive_prefix_sum(
        value: Column, partition_by: Sequence[str], order_by: Sequence[Column | str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value).over(window) - value

    bucket_totals_df = df.groupBy(group_col, bucket_col).agg(
        F.sum(weight).alias("_total")
    )
    bucket_offsets_df = bucket_totals_df.select(
        group_col,
        bucket_col,
        exclusive_prefix_sum(col("_total"), [group_col], [bucket_col]).alias("_base"),
    )
    offset = col("_base") + exclusive_prefix_sum(
        weight, [group_col, bucket_col], order_cols
    )
    return (
        df.join(bucket_offsets_df, [group_col, bucket_col])
        .withColumn(output_col, offset)
        .drop("_base")
    )
