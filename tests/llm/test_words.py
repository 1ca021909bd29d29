"""Tests for batch word splitting and shingling against reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from adtally.llm.arrays import from_binary, iter_text_slices, to_binary
from adtally.llm.words import WordSpans, shingle_sets
from tests.llm.corpus import EDGE_CASE_TEXTS, reference_shingles, split_words

TEXTS_STRATEGY = st.lists(
    st.text("aAbé \t\x0b\n\x00\x1c\u00a0", max_size=60), max_size=6
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    spans = WordSpans.split(pa.array(texts, pa.string()))
    words = [word for text in texts for word in split_words(text)]
    assert np.diff(spans.bounds).tolist() == [len(split_words(text)) for text in texts]
    hashes = spans.hashes().tolist()
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


@given(TEXTS_STRATEGY, st.integers(1, 5))
@settings(deadline=None)
def test_shingle_set_sizes_and_overlaps_match_reference(texts, shingle_size):
    hashes, offsets = shingle_sets(pa.array(texts, pa.string()), shingle_size)
    actual = [
        set(hashes[a:b].tolist()) for a, b in zip(offsets, offsets[1:], strict=False)
    ]
    expected = [reference_shingles(text, shingle_size) for text in texts]
    assert np.diff(offsets).tolist() == [len(shingles) for shingles in expected]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_long_words_differing_at_any_position_have_distinct_hashes():
    words = ["a" * i + "b" + "a" * (40 - i) for i in range(41)]
    assert len(set(WordSpans.split(pa.array(words)).hashes())) == 41


def test_text_slices_preserve_all_texts_intact():
    slices = list(iter_text_slices(pa.array(EDGE_CASE_TEXTS * 3), 1000))
    assert len(slices) > 2
    assert pa.concat_arrays(slices).to_pylist() == [
        text or "" for text in EDGE_CASE_TEXTS * 3
    ]


def test_ragged_arrays_round_trip_through_sliced_binary_column():
    column = to_binary(np.arange(6, dtype=np.uint32), np.array([0, 1, 1, 4, 6]))
    values, offsets = from_binary(column.slice(1, 2), np.uint32)
    assert (values.tolist(), offsets.tolist()) == ([1, 2, 3], [0, 0, 3])
