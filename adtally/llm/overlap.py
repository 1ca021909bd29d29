"""Multiply two row blocks of a sparse incidence matrix within a single task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adtally.llm.arrays import (
    counts_to_offsets,
    slice_by_weight,
    offsets_to_row_indices,
    spans,
)

Block = tuple[np.ndarray, np.ndarray]

# Columns that contribute to more than this fraction of the output cells use dense multiplication.
_DENSITY_THRESHOLD = 1 / 1000
_PANEL_COLUMNS = 1024
_PAIR_BATCH_SIZE = 1 << 21


def count_overlaps(left: Block, right: Block) -> np.ndarray:
    """Count the columns that each left row shares with each right row.

    A block is a ragged array of each row's distinct column keys. The outer products of sparse
    columns are accumulated cell by cell. Columns present in many rows, as with near duplicates,
    are gathered into dense panels and multiplied.
    """
    shape = len(left[1]) - 1, len(right[1]) - 1
    encoded = pc.dictionary_encode(pa.array(np.concatenate([left[0], right[0]])))
    columns = np.split(encoded.indices.to_numpy().astype(np.int64), [len(left[0])])
    rows = offsets_to_row_indices(left[1]), offsets_to_row_indices(right[1])
    column_nnz = [
        np.bincount(side, minlength=len(encoded.dictionary)) for side in columns
    ]
    is_dense = column_nnz[0] * column_nnz[1] > _DENSITY_THRESHOLD * shape[0] * shape[1]

    counts = np.zeros(shape[0] * shape[1], np.int64)
    csc_rows = np.sort(columns[1] << 32 | rows[1]) & 0xFFFFFFFF
    csc_offsets = counts_to_offsets(column_nnz[1])
    is_sparse = ~is_dense[columns[0]]
    row_idx = rows[0][is_sparse]
    col_idx = columns[0][is_sparse]
    for batch in slice_by_weight(column_nnz[1][col_idx], _PAIR_BATCH_SIZE):
        match_counts = column_nnz[1][col_idx[batch]]
        cells = np.repeat(row_idx[batch] * shape[1], match_counts)
        cells += csc_rows[spans(csc_offsets[col_idx[batch]], match_counts)]
        counts += np.bincount(cells, minlength=len(counts))

    counts = counts.reshape(shape)
    column_to_dense = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    dense_columns = [column_to_dense[side] for side in columns]
    for start in range(0, is_dense.sum(), _PANEL_COLUMNS):
        panels = [
            np.zeros((num_rows, _PANEL_COLUMNS), np.float32) for num_rows in shape
        ]
        for panel, row_idx, dense_idx in zip(panels, rows, dense_columns, strict=True):
            in_panel = (dense_idx >= start) & (dense_idx < start + _PANEL_COLUMNS)
            panel[row_idx[in_panel], dense_idx[in_panel] - start] = 1
        counts += (panels[0] @ panels[1].T).astype(np.int64)
    return counts


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each node's connected component."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
