"""Compact document fingerprints using one-permutation MinHash.

Each shingle is hashed once and assigned to one bin, which keeps its minimum hash. Empty bins are
filled by optimal densification (Shrivastava, 2017), and only a few low-order bits of each bin are
stored (Li and König, 2010). Fingerprinting needs no shuffle, and comparisons run in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    bit_count,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    transform,
    when,
    zip_with,
)

from adtally.llm.arrays import offsets_to_row_indices, splitmix64, iter_text_slices
from adtally.llm.words import SHINGLE_WORDS, shingles

_EMPTY_BIN = np.iinfo(np.uint64).max
_PROBE_BATCH_SIZE = 1 << 16


def densify(min_hashes: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first occupied bin in its random probe sequence.

    All documents (rows) use the same probe sequences, so filled bins have the same collision
    probability as occupied ones. Rows with no occupied bins are left unchanged.
    """
    occupied = min_hashes != _EMPTY_BIN
    rows, bins = np.nonzero(~occupied & occupied.any(axis=1, keepdims=True))
    dense, num_attempts = min_hashes.copy(), 0
    while len(rows):
        attempts = num_attempts + np.arange(
            np.clip(_PROBE_BATCH_SIZE // len(rows), 1, min_hashes.shape[1])
        )
        probes = (
            splitmix64(bins[:, None] << 32 | attempts) % min_hashes.shape[1]
        ).view(np.int64)
        source_bins = probes[
            np.arange(len(rows)), occupied[rows[:, None], probes].argmax(axis=1)
        ]
        dense[rows, bins] = min_hashes[rows, source_bins]
        unfilled = ~occupied[rows, source_bins]
        rows = rows[unfilled]
        bins = bins[unfilled]
        num_attempts = num_attempts + len(attempts)
    return dense


@dataclass(frozen=True)
class MinHash:
    """A MinHash configuration. Fingerprints are only comparable if their configurations match.

    The default uses 128 bytes and has a standard error of 0.03 at a similarity of 0.75.
    """

    bins: int = 256
    bits: int = 4
    width: int = SHINGLE_WORDS

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and the bins must fill 64-bit words"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of a full, untruncated text as an array of packed 64-bit words.

        The result depends only on the shingle set, so identical texts have identical fingerprints.
        Null, empty and blank texts share one fingerprint. No other column is read or modified.
        """

        @arrow_udf("array<bigint>")
        def minhash(texts: pa.Array) -> pa.Array:
            packed = np.concatenate(
                [self._pack(self._bin(chunk)) for chunk in iter_text_slices(texts)]
            )
            offsets = np.arange(len(packed) + 1, dtype=np.int32) * packed.shape[1]
            return pa.ListArray.from_arrays(offsets, packed.ravel().view(np.int64))

        return minhash(text)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate Jaccard similarity, between 0 and 1, from two fingerprints.

        The estimate is corrected for chance collisions in the low-order bits of unrelated bins.
        """
        lowest_bits = sum(1 << shift for shift in range(0, 64, self.bits))
        mask = lit(int(np.uint64(lowest_bits).astype(np.int64)))

        def count_mismatched_bins(left_word: Column, right_word: Column) -> Column:
            diff_bits = left_word.bitwiseXOR(right_word)
            for step in range(self.bits.bit_length() - 1):
                diff_bits = diff_bits.bitwiseOR(
                    shiftrightunsigned(diff_bits, 1 << step)
                )
            return bit_count(diff_bits.bitwiseAND(mask))

        counts = zip_with(left, right, count_mismatched_bins)
        mismatches = aggregate(counts, lit(0), lambda total, count: total + count)
        estimate = 1 - mismatches / (self.bins * (1 - 0.5**self.bits))
        return when(estimate < 0, 0.0).otherwise(estimate)

    def _bin(self, texts: pa.Array) -> np.ndarray:
        hashes, offsets = shingles(texts, self.width)
        bins = ((hashes >> 32) * self.bins >> 32).view(np.int64)
        min_hashes = np.full(len(texts) * self.bins, _EMPTY_BIN, np.uint64)
        np.minimum.at(
            min_hashes, offsets_to_row_indices(offsets) * self.bins + bins, hashes
        )
        return densify(min_hashes.reshape(len(texts), self.bins))

    def _pack(self, min_hashes: np.ndarray) -> np.ndarray:
        # Salt with the bin index so that chance collisions are independent across densified bins.
        low_bits = splitmix64(min_hashes ^ splitmix64(np.arange(self.bins))) & (
            (1 << self.bits) - 1
        )
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        return np.bitwise_or.reduce(
            low_bits.reshape(len(low_bits), -1, len(shifts)) << shifts, axis=2
        )


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    hex_words = transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0"))
    return lower(array_join(hex_words, ""))
