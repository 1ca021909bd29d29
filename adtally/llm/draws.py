"""Random sampling for a data mixture: assign a source block to each slot of each shard.

Sampling is deterministic given the seed and shard number, so any task can recompute any shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from adtally.llm.arrays import splitmix64, spans

# Shards are sampled in groups, and each group gets its exact share of every source's blocks.
SHARDS_PER_GROUP = 64

_FEISTEL_ROUNDS = 6


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of `range(size)`.

    A Feistel network permutes a domain rounded up to the next power of four, and is reapplied until
    the result is in range (cycle walking), so the permutation is never materialized.
    """
    half_widths = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    permuted = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        half_width = half_widths[pending]
        key = keys[pending]
        mask = (1 << half_width) - 1
        left = permuted[pending] >> half_width
        right = permuted[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            key = splitmix64(key)
            left, right = right, left ^ splitmix64(right ^ key) & mask
        permuted[pending] = left << half_width | right
        pending = pending[permuted[pending].view(np.int64) >= sizes[pending]]
    return permuted.view(np.int64)


def sample_source_counts(
    rng: np.random.Generator, remaining: np.ndarray, num_slots: int
) -> np.ndarray:
    """Sample multinomial counts weighted by and capped at `remaining`, resampling any excess."""
    counts = np.zeros_like(remaining)
    while unfilled := num_slots - counts.sum():
        capacity = remaining - counts
        counts += np.minimum(
            rng.multinomial(unfilled, capacity / capacity.sum()), capacity
        )
    return counts


def _sample_shard_group(
    block_quotas: np.ndarray, group: int, num_shards: int, seed: int
) -> list[np.ndarray]:
    """Return the shard, slot, source and per-source sample index of every slot in a shard group."""
    start = group * SHARDS_PER_GROUP
    end = min((group + 1) * SHARDS_PER_GROUP, num_shards)
    # Use a random rounding offset per source, or small sources would all land in the last group.
    offsets = np.random.default_rng([seed, num_shards]).integers(
        num_shards, size=len(block_quotas)
    )
    sampled, target = (
        ((block_quotas.astype(object) * bound + offsets) // num_shards).astype(np.int64)
        for bound in (start, end)
    )
    shard_columns = []
    for shard in range(start, end):
        rng = np.random.default_rng([seed, shard])
        num_slots = -(-int((target - sampled).sum()) // (end - shard))
        counts = sample_source_counts(rng, target - sampled, num_slots)
        sources = np.repeat(np.arange(len(target)), counts)
        slots = np.argsort(rng.permutation(sources), stable=True)
        shard_columns.append(
            (np.full(num_slots, shard), slots, sources, spans(sampled, counts))
        )
        sampled = sampled + counts
    return [np.concatenate(column) for column in zip(*shard_columns, strict=True)]


def sample_slots(
    spark: SparkSession,
    sizes: np.ndarray,
    quotas: np.ndarray,
    block_words: int,
    shard_blocks: int,
    seed: int,
) -> DataFrame:
    """Sample `quotas` words from sources of `sizes` words into shards of about `shard_blocks` slots.

    Returns one row per `shard` and `slot`, with the source `number`, `epoch`, `block` and the count
    of `words` taken from that block. A source's trailing partial block comes last in every epoch.
    """
    blocks_per_epoch = -(-sizes // block_words)
    full_blocks = sizes // block_words
    full_epochs, remainder = np.divmod(quotas, np.maximum(sizes, 1))
    block_quotas = full_epochs * blocks_per_epoch - (-remainder // block_words)
    num_shards = -(-int(block_quotas.sum()) // shard_blocks)

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in (group for batch in batches for group in batch["id"].to_pylist()):
            shard, slot, source, sample_index = _sample_shard_group(
                block_quotas, group, num_shards, seed
            )
            epoch, index = np.divmod(sample_index, blocks_per_epoch[source])
            keys = splitmix64(splitmix64(source << 32 | epoch) + np.uint64(seed))
            block = index.copy()
            is_full = index < full_blocks[source]
            block[is_full] = permute(
                index[is_full], full_blocks[source[is_full]], keys[is_full]
            )
            epoch_quota = np.minimum(
                quotas[source] - epoch * sizes[source], sizes[source]
            )
            words = np.minimum(epoch_quota - index * block_words, block_words)
            yield pa.record_batch(
                [shard, slot, source, epoch, block, words], names=column_names
            )

    column_names = ["shard", "slot", "number", "epoch", "block", "words"]
    groups_df = spark.range(-(-num_shards // SHARDS_PER_GROUP))
    return groups_df.mapInArrow(
        sample_partition, ", ".join(f"{name} bigint" for name in column_names)
    )
