"""Split a key space into ranges of known weight, using split points from a weighted sample.

Each record has a `key`, a `tie` column that breaks ties within a key, and a positive `weight`. Keys
are non-null integers, strings or binary. Sampling is hash-based, so the ranges depend only on the
records and not on how they are partitioned.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    greatest,
    lit,
    pmod,
    struct,
    xxhash64,
)

from adtally.operators.frames import with_constant_columns

SAMPLES_PER_RANGE = 16

Position = tuple[Any, int]
_BEFORE_ALL_TIES = -(1 << 64)
_AFTER_ALL_TIES = 1 << 64


@dataclass(frozen=True)
class KeyRange:
    """An inclusive range between two actual record positions, with exact weight and row count."""

    first: Position
    last: Position
    weight: int
    rows: int

    @property
    def divisible(self) -> bool:
        """Whether the range spans more than one position and can therefore be split."""
        return self.first != self.last

    @property
    def one_key(self) -> bool:
        """Whether all records in the range have the same key."""
        return self.first[0] == self.last[0]


def range_index(starts: Sequence[Position]) -> Column:
    """Return the index of the last start at or before each record. `starts` must be ascending."""
    if len(starts) < 2:
        return lit(0)

    @arrow_udf("int")
    def find_range(keys: pa.Array, ties: pa.Array) -> pa.Array:
        positions = zip(keys.to_pylist(), ties.to_pylist(), strict=True)
        return pa.array(
            [bisect_right(starts, position) - 1 for position in positions], pa.int32()
        )

    return find_range("key", "tie")


def compute_range_stats(
    records: DataFrame, starts: Sequence[Position] = ()
) -> list[KeyRange]:
    """Return the bounds, weight and row count of each non-empty range, in ascending order."""
    position = struct("key", "tie")
    stats_df = (
        records.withColumn("range", range_index(starts))
        .groupBy("range")
        .agg(F.min(position), F.max(position), F.sum("weight"), count("*"))
    )
    return [
        KeyRange(tuple(first), tuple(last), weight, row_count)
        for _, first, last, weight, row_count in sorted(stats_df.collect())
    ]


def split_ranges(
    records: DataFrame, ranges: Sequence[KeyRange], steps: dict[int, float]
) -> list[KeyRange]:
    """Split the divisible ranges listed in `steps` and recompute the range statistics.

    `steps` maps a range index to the approximate target weight of its subranges. A range with
    multiple keys is only split at key boundaries, so a key is never split before its own weight is
    known. About `SAMPLES_PER_RANGE` positions are collected for each new subrange.
    """
    if len(ranges) == 1:
        to_split_df = with_constant_columns(records, range=0, step=float(steps[0]))
    else:
        targets = pa.table(
            {"range": list(steps), "step": [float(step) for step in steps.values()]}
        )
        indexed_df = records.withColumn(
            "range", range_index([key_range.first for key_range in ranges])
        )
        to_split_df = indexed_df.join(
            broadcast(records.sparkSession.createDataFrame(targets)), "range"
        )
    weight_per_sample = col("step") / SAMPLES_PER_RANGE
    # Vary the hash on each pass: oversized ranges are those the previous sample covered poorly.
    hash_fraction = pmod(xxhash64("key", "tie", lit(len(ranges))), lit(1 << 40)) / (
        1 << 40
    )
    sample_df = (
        to_split_df.filter(hash_fraction * weight_per_sample < col("weight"))
        .groupBy("range", "key", "tie")
        .agg(F.sum(greatest("weight", weight_per_sample)))
    )
    starts = {key_range.first for key_range in ranges}
    unsplit_ids = set(steps)
    for range_id, sampled_rows in groupby(
        sorted(sample_df.collect()), key=lambda row: row[0]
    ):
        key_range, positions = ranges[range_id], [row[1:] for row in sampled_rows]
        estimated_weight = sum(weight for _, _, weight in positions)
        splitters = _select_splitters(
            positions,
            steps[range_id] * estimated_weight / key_range.weight,
            key_range.one_key,
        )
        if valid_splitters := {
            point for point in splitters if key_range.first < point <= key_range.last
        }:
            starts |= valid_splitters
            unsplit_ids.remove(range_id)
    for key_range in (ranges[range_id] for range_id in unsplit_ids):
        starts.add(
            key_range.last
            if key_range.one_key
            else (key_range.last[0], _BEFORE_ALL_TIES)
        )
    return compute_range_stats(records, sorted(starts))


def _select_splitters(sample: list[tuple], step: float, by_tie: bool) -> list[Position]:
    """Select a split point per `step` of estimated weight, and on both sides of any heavier key."""
    splitters, running_weight = [], 0.0
    for position, sampled_rows in groupby(
        sample, key=lambda row: (row[0], row[1] if by_tie else _BEFORE_ALL_TIES)
    ):
        weight = sum(row[2] for row in sampled_rows)
        if running_weight + weight > step:
            splitters.append(position)
            running_weight = 0.0
        if weight > step and not by_tie:
            splitters.append((position[0], _AFTER_ALL_TIES))
        running_weight += weight
    return splitters
