"""Range-partition records by key into shards of roughly equal size."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    octet_length,
    row_number,
    xxhash64,
    zeroifnull,
)

from adtally.llm.frames import (
    materialize_and_clean_shuffle,
    unnest_columns,
    nest_columns,
)
from adtally.llm.splitters import (
    KeyRange,
    compute_range_stats,
    range_index,
    split_ranges,
)

# Framing overhead per record in a shard, in bytes.
RECORD_OVERHEAD = 8

_SPLIT_FACTOR = 32


def record_bytes(text: Column | str) -> Column:
    """Return the record size: the text's UTF-8 length (0 if null) plus framing overhead."""
    return zeroifnull(octet_length(text)).cast("bigint") + RECORD_OVERHEAD


def assign_shards(
    records: DataFrame,
    key: Column,
    size: Column,
    num_shards: int,
    id_col: str = "doc_id",
    tolerance: float = 0.01,
    range_bytes: int = 1 << 30,
) -> DataFrame:
    """Add each record's `shard` and `slot` within it, both zero-based, contiguous, in `key` order.

    Split points are quantiles of a sample weighted by `size`. Each range's exact weight is then
    computed. A range is oversized, and is resampled and split again, if it exceeds `range_bytes` or
    a small fraction of a shard, or if it shifts a shard boundary from its ideal position by more
    than `tolerance` times the shard size. Only range totals are collected, and each task processes
    one range, never a whole shard or hot key.

    `key` must be an integer, string or binary. Records with the same key stay together unless that
    key alone is oversized, in which case they are split by `id_col`. Rows with the same key and id
    are never split, and each gets its own slot. A null key is treated as 0 or empty, a null id as
    an ordinary id, and a size that is null or below 1 as 1. Some shards stay empty if there are too
    few records or a record is larger than a shard. All input columns are preserved, except that
    existing `shard` and `slot` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    key_type = records.select(key).dtypes[0][1]
    keyed_df = materialize_and_clean_shuffle(
        nest_columns(
            records,
            key=coalesce(
                key, lit("" if key_type in ("string", "binary") else 0).cast(key_type)
            ),
            tie=xxhash64(id_col),
            weight=greatest(size.cast("bigint"), lit(1)),
        )
    )
    positions_df = keyed_df.drop("row")
    ranges = compute_range_stats(positions_df)
    while target_weights := _find_oversized_ranges(
        ranges, num_shards, tolerance, range_bytes
    ):
        ranges = split_ranges(positions_df, ranges, target_weights)

    assignments_df = records.sparkSession.createDataFrame(
        _assign_ranges_to_shards(ranges, num_shards)
    )
    row_offset = (
        row_number().over(Window.partitionBy("range").orderBy("key", "tie", "weight"))
        - 1
    )
    sharded_df = (
        keyed_df.withColumn(
            "range", range_index([key_range.first for key_range in ranges])
        )
        .join(broadcast(assignments_df), "range")
        .withColumn("slot", col("first_slot") + row_offset)
    )
    return unnest_columns(sharded_df, "shard", "slot")


def _cumulative_weights(ranges: Sequence[KeyRange]) -> list[int]:
    return list(accumulate((key_range.weight for key_range in ranges), initial=0))


def _find_oversized_ranges(
    ranges: Sequence[KeyRange], num_shards: int, tolerance: float, range_bytes: int
) -> dict[int, float]:
    """Map the index of each range that needs splitting to the target weight of its subranges."""
    *offsets, total_weight = _cumulative_weights(ranges)
    shard_weight = total_weight / num_shards
    default_target = min(shard_weight / _SPLIT_FACTOR, range_bytes / 2)
    target_weights = {}
    for range_id, (key_range, offset) in enumerate(zip(ranges, offsets, strict=True)):
        to_boundary = -offset % shard_weight
        if key_range.divisible and key_range.weight > 2 * default_target:
            target_weights[range_id] = default_target
        elif (
            key_range.divisible
            and min(to_boundary, key_range.weight - to_boundary)
            > tolerance * shard_weight
        ):
            target_weights[range_id] = key_range.weight / _SPLIT_FACTOR
    return target_weights


def _assign_ranges_to_shards(ranges: Sequence[KeyRange], num_shards: int) -> pa.Table:
    """Assign each range to the shard that contains its midpoint by cumulative weight."""
    *offsets, total_weight = _cumulative_weights(ranges)
    shard_row_counts, rows = [0] * num_shards, []
    for range_id, (key_range, offset) in enumerate(zip(ranges, offsets, strict=True)):
        shard = (2 * offset + key_range.weight) * num_shards // (2 * total_weight)
        rows.append(
            {"range": range_id, "shard": shard, "first_slot": shard_row_counts[shard]}
        )
        shard_row_counts[shard] += key_range.rows
    schema = pa.schema(
        {"range": pa.int32(), "shard": pa.int32(), "first_slot": pa.int64()}
    )
    return pa.Table.from_pylist(rows, schema)


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write one `shard=N` directory per shard. Reading its files by name gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
