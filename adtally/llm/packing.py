"""Pack chunks into few sequences using the minimum bin slack heuristic (Gupta and Ho, 1999).

Chunks of equal length are interchangeable, so bins are planned from the length histogram. It has
at most `capacity` entries regardless of corpus size, and the whole corpus is packed as one problem.
Spark then ranks the chunks of each length and maps each rank to its planned position.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from adtally.llm.frames import (
    materialize_and_clean_shuffle,
    unnest_columns,
    with_offsets,
    nest_columns,
)


def solve_subset_sum(histogram: Mapping[int, int], capacity: int) -> Counter[int]:
    """Select the chunks with the largest total length that does not exceed `capacity`.

    `histogram` must be ordered by descending length. Bit s of `reachable` is set if some subset
    sums to s. Lengths are added longest first, stopping once an exact fit exists, which saves the
    short chunks for bins that need them.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in histogram.items():
        if length > capacity or not count:
            continue
        history.append((length, reachable))
        remaining = min(count, capacity // length)
        batch_size = 1
        while remaining:
            batch_size = min(batch_size, remaining)
            reachable |= reachable << batch_size * length & capacity_mask
            remaining = remaining - batch_size
            batch_size = 2 * batch_size
        if reachable >> capacity:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield each packing pattern (chunk counts by length) and the number of bins that use it.

    A pattern starts with the longest remaining chunk (Fleszar and Hindi, 2002) and adds the subset
    of the others that minimizes slack. It is repeated as often as the remaining chunks allow.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = solve_subset_sum(remaining, capacity - longest)
        remaining[longest] += 1
        pattern[longest] += 1
        num_bins = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= count * num_bins
            if not remaining[length]:
                del remaining[length]
        yield pattern, num_bins


def _place(histogram: Mapping[int, int], capacity: int) -> Column:
    """Map a chunk's `length` and its `rank` within that length to a `sequence_id` and `offset`."""
    runs, sequence_id = [], 0
    for pattern, num_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            runs.append((length, sequence_id, offset, count, count * num_bins))
            offset += length * count
        sequence_id += num_bins
    lengths, sequence_ids, offsets, per_bin, sizes = (
        np.array(sorted(runs), np.int64).reshape(-1, 5).T
    )
    run_starts = np.cumsum(sizes) - sizes

    @arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def look_up_position(length: pa.Array, rank: pa.Array) -> pa.Array:
        global_rank = (
            run_starts[np.searchsorted(lengths, length.to_numpy())] + rank.to_numpy()
        )
        run = np.searchsorted(run_starts, global_rank, side="right") - 1
        bin_idx, rank_in_bin = np.divmod(global_rank - run_starts[run], per_bin[run])
        position = [
            sequence_ids[run] + bin_idx,
            offsets[run] + rank_in_bin * lengths[run],
        ]
        return pa.StructArray.from_arrays(position, ["sequence_id", "offset"])

    return look_up_position("length", "rank")


def pack_pieces(
    chunks_df: DataFrame, capacity: int, id_col: str = "doc_id"
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within it, both zero-based with no gaps.

    Requires the id, `piece` and `length` columns. Existing `sequence_id` and `offset` columns are
    replaced, and all others are preserved. Every row is assigned once, including duplicates and
    rows with a null id. Ties on length are broken deterministically by a hash of id and `piece`.
    Raises `ValueError` if a length is null, below 1 or above `capacity`. Empty input returns no rows.
    """
    sort_hash = xxhash64(id_col, "piece")
    nested_df = materialize_and_clean_shuffle(
        nest_columns(chunks_df, length=col("length").cast("bigint"), mark=sort_hash)
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(nested_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    salt_counts = {
        "length": list(histogram),
        "lanes": [isqrt(count) for count in histogram.values()],
    }
    salt_counts = pa.table(
        salt_counts, pa.schema({"length": pa.int64(), "lanes": pa.int64()})
    )
    salted_df = nested_df.join(
        broadcast(chunks_df.sparkSession.createDataFrame(salt_counts)), "length"
    )
    salted_df = salted_df.withColumn("lane", pmod("mark", "lanes"))
    ranked_df = with_offsets(salted_df, "length", "lane", ["mark"], lit(1), "rank")
    packed_df = ranked_df.withColumn("place", _place(histogram, capacity)).select(
        "row", "place.*"
    )
    return unnest_columns(packed_df, "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Return one row per sequence with its concatenated `ids`, `documents` and their `offsets`."""
    chunks = sort_array(collect_list(struct("offset", col(id_col).alias("id"), "ids")))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed_df.groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("pieces.id").alias("documents"),
            col("pieces.offset").alias("offsets"),
        )
    )
