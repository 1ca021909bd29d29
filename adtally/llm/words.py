"""Tokenize batches of texts and compute 64-bit hashes of their words and word shingles."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adtally.llm.arrays import counts_to_offsets, from_binary, splitmix64, spans

# Word delimiters: space and the control characters from tab to carriage return.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

SHINGLE_WORDS = 5

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)


def is_visible(data: np.ndarray) -> np.ndarray:
    """Return a mask of the non-whitespace bytes, as matched by `WORD`."""
    return (data != 0x20) & (data - 0x09 > 4)


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII alphanumeric or non-ASCII."""
    return (data >= 0x80) | ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10)


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of words in UTF-8 `data`. Text i contains words `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, is_word_byte: Callable = is_visible) -> WordSpans:
        """Tokenize non-null texts into maximal runs of bytes that satisfy `is_word_byte`."""
        data, offsets = from_binary(texts, np.uint8)
        data = np.insert(data, np.append(offsets[1:], np.full(8, len(data))), 0x20)
        transitions = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
        starts = np.ascontiguousarray(transitions[::2])
        bounds = np.searchsorted(starts, offsets + np.arange(len(offsets)))
        return cls(data, starts, transitions[1::2] - starts, bounds)

    def read(self, starts: np.ndarray, byte_counts: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian integer."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(byte_counts, 8)]

    def hashes(self) -> np.ndarray:
        """Hash each full word in eight-byte chunks."""
        sums = splitmix64(self.read(self.starts, self.lengths)) + self.lengths.view(
            np.uint64
        )
        long_word_idx = np.flatnonzero(self.lengths > 8)
        tail_counts = (self.lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, tail_counts)
        offsets = 8 * spans(1, tail_counts)
        tail_chunks = self.read(
            self.starts[word_idx] + offsets, self.lengths[word_idx] - offsets
        )
        np.add.at(sums, word_idx, splitmix64(tail_chunks ^ splitmix64(offsets)))
        return splitmix64(sums)


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and per-text offsets of `width`-word shingles, ignoring ASCII case.

    A text with fewer than `width` words yields one shingle, or none if it has no words.
    """
    words = WordSpans.split(pc.ascii_lower(texts))
    word_counts = np.diff(words.bounds)
    offsets = counts_to_offsets(word_counts + width - 1)
    padded_hashes = np.zeros(offsets[-1] + width, np.uint64)
    padded_hashes[spans(offsets[:-1], word_counts)] = words.hashes()
    rolling_hashes = np.zeros(offsets[-1], np.uint64)
    for position in range(width):
        rolling_hashes *= _SHINGLE_BASE
        rolling_hashes += padded_hashes[position : position + len(rolling_hashes)]
    counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return splitmix64(rolling_hashes[spans(offsets[:-1], counts)]), counts_to_offsets(
        counts
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Like `shingles`, but sort and deduplicate each text's hashes."""
    hashes, bounds = shingles(texts, width)
    for start, stop in pairwise(bounds.tolist()):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[bounds] = True
    unique_idx = np.flatnonzero(is_first[:-1])
    return hashes[unique_idx], np.searchsorted(unique_idx, bounds)
