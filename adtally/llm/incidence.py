"""The document-by-shingle incidence matrix, pruned for a similarity join.

Every shingle of every document is counted. Columns with a single entry contribute to no overlap and
are dropped, as are rows with too few remaining entries to reach the similarity threshold.

Each row block shuffles its partial counts to the column blocks, which return the shingles that
occur more than once. Even a shingle in a third of all documents takes only one entry per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from hashlib import blake2b
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64, zeroifnull

from adtally.llm.arrays import (
    from_binary,
    find_run_offsets,
    iter_text_slices,
    to_binary,
)
from adtally.llm.frames import repartition_round_robin
from adtally.llm.words import shingle_sets

_ROW_BLOCKS_PER_COLUMN_BLOCK = 2
_COUNTS_SCHEMA = "row_block int, column_block int, codes binary, counts binary"
_MAX_COUNT = np.iinfo(np.uint16).max


@dataclass(frozen=True)
class _ShingleCounter:
    """Counts shingles by a code made up of their column block and 32 more bits of their hash.

    Code collisions and saturated counts only distort a shingle's frequency. The distortion is the
    same for all documents and never hides a shared shingle, so it cannot affect the join result.
    """

    width: int
    threshold: Fraction
    column_blocks: int

    def _sets(
        self, docs: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for texts in iter_text_slices(docs["text"]):
            hashes, offsets = shingle_sets(texts, self.width)
            codes = (
                (hashes >> 32) * self.column_blocks >> 32
            ) << 32 | hashes & 0xFFFFFFFF
            yield hashes, offsets, codes.view(np.int64)

    def tally(self, docs: pa.Table) -> pa.Table:
        """Compute a row block's partial shingle counts, with one output row per column block."""
        all_codes = np.concatenate([codes for _, _, codes in self._sets(docs)])
        codes, counts = np.unique(all_codes, return_counts=True)
        offsets = find_run_offsets(codes >> 32)
        return pa.table(
            {
                "row_block": np.full(
                    len(offsets) - 1, docs["row_block"][0].as_py(), np.int32
                ),
                "column_block": (codes[offsets[:-1]] >> 32).astype(np.int32),
                "codes": to_binary(codes.astype(np.uint32), offsets),
                "counts": to_binary(
                    np.minimum(counts, _MAX_COUNT).astype(np.uint16), offsets
                ),
            }
        )

    def reply(self, partial_counts: pa.Table) -> pa.Table:
        """Replace a column block's partial counts with global counts, keeping only shared codes."""
        codes, offsets = from_binary(partial_counts["codes"], np.uint32)
        counts, _ = from_binary(partial_counts["counts"], np.uint16)
        indexed_codes = np.sort(codes.astype(np.int64) << 31 | np.arange(len(codes)))
        order = indexed_codes & 0x7FFFFFFF
        run_offsets = find_run_offsets(indexed_codes >> 31)
        sums = np.add.reduceat(counts[order], run_offsets[:-1], dtype=np.float32)
        totals = np.empty(len(codes), np.float32)
        totals[order] = np.repeat(sums, np.diff(run_offsets))
        shared_indices = np.flatnonzero(totals > 1)
        offsets = np.searchsorted(shared_indices, offsets)
        global_counts = (
            partial_counts.select(["row_block", "column_block"])
            .append_column("codes", to_binary(codes[shared_indices], offsets))
            .append_column("counts", to_binary(totals[shared_indices], offsets))
        )
        return global_counts.filter(np.diff(offsets) > 0)

    def profile(self, docs: pa.Table, global_counts: pa.Table) -> pa.Table:
        """Return a row block's set sizes, plus shared shingles for sets that have enough of them."""
        low_bits, offsets = from_binary(global_counts["codes"], np.uint32)
        high_bits = np.repeat(
            global_counts["column_block"].to_numpy().astype(np.int64), np.diff(offsets)
        )
        shared_codes = pa.array(high_bits << 32 | low_bits)
        totals = np.append(
            from_binary(global_counts["counts"], np.float32)[0], np.float32(1)
        )
        sizes, digests, rows, seen = [], [], [], set()
        key_fields = {field.name: field.type for field in docs["key"].type}
        docs = docs.sort_by(
            [(pc.field("key", name), "ascending") for name in key_fields]
        )
        for hashes, offsets, codes in self._sets(docs):
            frequency = totals[
                pc.index_in(codes, shared_codes).fill_null(-1).to_numpy()
            ]
            for start, stop in pairwise(offsets.tolist()):
                size = stop - start
                num_shared = np.count_nonzero(frequency[start:stop] > 1)
                digest = row = None
                if num_shared and num_shared >= size * self.threshold:
                    digest = blake2b(hashes[start:stop], digest_size=16).digest()
                if digest and digest not in seen:
                    rarest_first = np.argsort(frequency[start:stop], stable=True)[
                        size - num_shared :
                    ]
                    row = hashes[start:stop][rarest_first].view(np.int64)
                    seen.add(digest)
                sizes.append(size)
                digests.append(digest)
                rows.append(row)
        return pa.table(
            {
                "key": docs["key"].cast(pa.struct(key_fields)),
                "size": pa.array(sizes, pa.int64()),
                "digest": pa.array(digests, pa.binary()),
                "shingles": pa.array(rows, pa.list_(pa.int64())),
            }
        )


def _group_by_block(df: DataFrame, block_col: str) -> GroupedData:
    return repartition_round_robin(df, block_col).groupBy(block_col)


def build_incidence_rows(
    docs: DataFrame, width: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Compute the shingle set `size` of each document, given its struct `key` and `text`.

    Rows that could reach `threshold` also get the set's `digest`. Among identical sets, at least
    the row with the smallest key gets `shingles`: those shared with other documents, rarest first.
    """
    total_bytes = docs.select(F.sum(zeroifnull(octet_length("text")) + 128)).first()[0]
    num_row_blocks = ceil((total_bytes or 1) / block_bytes)
    counter = _ShingleCounter(
        width, threshold, ceil(num_row_blocks / _ROW_BLOCKS_PER_COLUMN_BLOCK)
    )
    block_id = pmod(xxhash64("key"), lit(num_row_blocks)).cast("int")
    row_blocks = _group_by_block(docs.withColumn("row_block", block_id), "row_block")
    partial_counts_df = row_blocks.applyInArrow(
        lambda block: counter.tally(block), _COUNTS_SCHEMA
    )
    column_blocks = _group_by_block(partial_counts_df, "column_block")
    global_counts_df = column_blocks.applyInArrow(
        lambda counts: counter.reply(counts), _COUNTS_SCHEMA
    )
    schema = f"key {dict(docs.dtypes)['key']}, size bigint, digest binary, shingles array<bigint>"
    cogrouped = row_blocks.cogroup(_group_by_block(global_counts_df, "row_block"))
    return cogrouped.applyInArrow(
        lambda block, counts: counter.profile(block, counts), schema
    )
