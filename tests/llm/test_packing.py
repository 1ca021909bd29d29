"""Tests for tokenization, chunking and sequence packing."""

import random
from bisect import bisect_left, insort
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adtally.llm import tokens
from adtally.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_pieces,
    plan_bins,
)
from adtally.llm.tokens import BatchEncoder, tokenize_and_chunk, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns

WORD_TOKENIZER = "word_bpe_49k.json"


@given(st.lists(st.integers(1, 40), max_size=9), st.integers(0, 90))
@settings(deadline=None)
def test_subset_sum_matches_brute_force(lengths, capacity):
    selected = solve_subset_sum(Counter(sorted(lengths, reverse=True)), capacity)
    sums = (
        sum(subset) for count in range(10) for subset in combinations(lengths, count)
    )
    assert selected <= Counter(lengths)
    assert sum(selected.elements()) == max(total for total in sums if total <= capacity)


@pytest.mark.parametrize("typical", [5.5, 6.3])
def test_plan_packs_all_pieces_in_no_more_bins_than_best_fit_decreasing(typical):
    lengths = (
        np.random.default_rng(0).lognormal(typical, 0.8, 20_000).astype(int) % 2048 + 1
    )
    free_space = []
    for length in sorted(lengths.tolist(), reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else 2048) - length,
        )
    plan = plan_bins(Counter(lengths.tolist()), 2048)
    bins = [pattern for pattern, repeats in plan for _ in range(repeats)]
    assert sorted(
        length for pattern in bins for length in pattern.elements()
    ) == sorted(lengths)
    assert max(sum(pattern.elements()) for pattern in bins) <= 2048
    assert len(bins) <= len(free_space)


@pytest.mark.parametrize(
    ("name", "wordwise"), [(WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_batch_encoder_matches_tokenizer_when_cache_is_full(
    monkeypatch, name, wordwise
):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 20_000)
    encoder = BatchEncoder(resolve_tokenizer_path(name).read_text(encoding="utf-8"), [])
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    assert encoder.wordwise == wordwise
    rng = random.Random(0)
    fragments = [*"abJSΣİß'sé\u0301\u030c.,!=\u03381  \t\n\x0b\x1c\u00a0\u2028文"]
    fragments += ["'ll", "<|endoftext|>", "<|ENDOFTEXT|>"]
    for _ in range(8):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(80)
        ]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts]).slice(1))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_packed_sequences_have_no_gaps_and_preserve_all_documents(spark):
    texts = [*EDGE_CASE_TEXTS, *(prose(n % 37, n) for n in range(150)), *["a b c"] * 70]
    rows = [*enumerate(texts), (None, "no id"), (10, texts[10])]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string"), "length", "ids"
    )
    pieces_df = tokenize_and_chunk(docs_df, resolve_tokenizer_path(WORD_TOKENIZER), 64)
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "mark", "rank", "OFFSET"), 64
    )
    assert {(row.rank, row.row) for row in packed_df.collect()} == {("mine", "mine")}

    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(WORD_TOKENIZER)))
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(ids), 64):
            expected[doc_id, start // 64, start, ids[start : start + 64].tobytes()] += 1
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert expected == Counter(
        (*row[:3], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_df.collect()
    )
    num_bytes = sum(len(piece[3]) for piece in expected.elements())
    assert (
        sum(map(len, sequences.values())) == num_bytes
        and max(map(len, sequences.values())) == 256
    )
    assert sorted(sequences) == list(range(-(-num_bytes // 256)))


def test_empty_input_returns_no_sequences(spark):
    pieces_df = tokenize_and_chunk(
        documents(spark, []), resolve_tokenizer_path(WORD_TOKENIZER), 8
    )
    assert pack_pieces(pieces_df, 8).collect() == []


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, length)], "doc_id int, piece int, length int"
            ),
            8,
        )
