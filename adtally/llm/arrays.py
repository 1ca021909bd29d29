"""Ragged array helpers for vectorized processing of text batches, without per-word loops.

A ragged array is a flat array of values plus `offsets`: row i is `values[offsets[i]:offsets[i+1]]`.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with one step of the SplitMix64 generator, which is bijective."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert per-row value counts to row offsets."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def spans(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def find_run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode a ragged array as a binary column, avoiding per-element serialization in Spark."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary or string column into values and offsets. It must not contain nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = column.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, excluding the last element, is below `limit`."""
    for start, stop in pairwise(
        find_run_offsets(counts_to_offsets(weights)[:-1] // limit).tolist()
    ):
        yield slice(start, stop)


def iter_text_slices(
    texts: pa.Array | pa.ChunkedArray, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield whole texts in batches of about `target_bytes` to bound memory; nulls become empty."""
    for row_slice in slice_by_weight(
        np.asarray(pc.binary_length(texts).fill_null(0), np.int64) + 256, target_bytes
    ):
        batch = texts[row_slice].fill_null("")
        yield batch.combine_chunks() if isinstance(batch, pa.ChunkedArray) else batch


def release_unused_memory() -> None:
    """Release unused Arrow pool memory, since the process keeps running after its peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
