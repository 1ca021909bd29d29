"""Tests for source mixing: target sizes, sampling and the contents of the mixture."""

from collections import Counter

import numpy as np
import pytest

from adtally.llm import mixing
from adtally.llm.draws import sample_source_counts, sample_slots, permute
from adtally.llm.mixing import compute_capped_targets, mix_sources, cycle_weights
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns, split_words

DOCS_SCHEMA = "doc_id long, text string, source string"
SOURCES = ["hot", "hot", "B", "a", None]
# Each word encodes its document id and position, so it can be traced through the mixture.
ROWS = [
    (n, " ".join(f"{n}:{i}" for i in range(n * 7 % 40)), SOURCES[n % 5])
    for n in range(150)
]


@pytest.fixture(scope="module")
def mixture(spark):
    docs = spark.createDataFrame(ROWS, DOCS_SCHEMA)
    return mix_sources(
        docs, cycle_weights(3, 1, 2), 1.5, 2, block_words=8, shard_blocks=4
    )


def test_redistributes_excess_from_capped_sources():
    assert compute_capped_targets([10, 100, 40], [3, 1, 2], 1.5, 2) == [20, 125, 80]
    assert compute_capped_targets([100, 100], [3, 1], 1, 2) == [150, 50]
    assert compute_capped_targets([0, 10, 10], [1, 1, 0], 5, 2) == [0, 20, 0]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000])
def test_different_keys_produce_different_permutations(size):
    permutation_a, permutation_b = (
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
        for key in (1, 2)
    )
    assert sorted(permutation_a) == sorted(permutation_b) == list(range(size))
    assert size < 16 or (permutation_a != permutation_b).mean() > 0.6


def test_source_counts_are_multinomial_and_never_exceed_available():
    rng = np.random.default_rng(0)
    counts = np.array(
        [sample_source_counts(rng, np.array([3000, 1000]), 100) for _ in range(2000)]
    )
    assert counts[:, 0].mean() == pytest.approx(75, abs=0.5)
    assert counts[:, 0].var() == pytest.approx(18.75, rel=0.15)
    assert sample_source_counts(rng, np.array([1, 0, 9]), 10).tolist() == [1, 0, 9]


def test_small_sources_are_distributed_across_all_shards(spark):
    sizes = np.ones(4000, np.int64)
    shard_sizes = Counter(
        row.shard for row in sample_slots(spark, sizes, sizes, 8, 20, 0).collect()
    )
    assert len(shard_sizes) == 200 and max(shard_sizes.values()) <= 26


def test_sources_meet_targets_and_documents_respect_max_epochs(mixture):
    usage = mixture.usage().collect()
    assert sorted((row.id, row.size) for row in usage) == [
        (n, n * 7 % 40) for n in range(150)
    ]
    assert all(row.taken <= 2 * row.size for row in usage)
    source_order = ["B", "a", "hot", None]
    sizes = [
        sum(row.size for row in usage if row.source == source)
        for source in source_order
    ]
    for source, size, target in zip(
        source_order, sizes, compute_capped_targets(sizes, [3, 1, 2, 3], 1.5, 2)
    ):
        source_rows = [row for row in usage if row.source == source]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (size, float(target))
        }
        assert sum(row.taken for row in source_rows) == int(target)
        assert all(row.taken >= target // size * row.size for row in source_rows)


def test_blocks_documents_and_usage_are_consistent(mixture):
    blocks = mixture.blocks().collect()
    docs = mixture.documents().collect()
    block_word_counts = Counter(word for block in blocks for word in block.words)
    assert block_word_counts == Counter(
        word for row in docs for word in split_words(row.text)
    )
    words_per_doc = Counter(
        int(word.split(":")[0]) for word in block_word_counts.elements()
    )
    assert words_per_doc == {
        row.id: row.taken for row in mixture.usage().collect() if row.taken
    }
    assert (
        max(Counter((b.epoch, word) for b in blocks for word in b.words).values()) == 1
    )
    assert sum(len(block.words) != 8 for block in blocks) <= 2 * 4
    shard_sizes = Counter(block.shard for block in blocks)
    assert len(shard_sizes) > 64
    positions = sorted((block.shard, block.slot) for block in blocks)
    assert positions == [
        (shard, slot)
        for shard in range(len(shard_sizes))
        for slot in range(shard_sizes[shard])
    ]


def test_mixture_depends_on_seed_but_not_partitioning(spark, mixture):
    docs = spark.createDataFrame(ROWS[::-1], DOCS_SCHEMA).repartition(5)
    same_seed_mix, other_seed_mix = (
        mix_sources(docs, cycle_weights(3, 1, 2), 1.5, 2, 8, 4, seed) for seed in (0, 1)
    )
    assert set(same_seed_mix.usage().collect()) == set(mixture.usage().collect())
    assert set(other_seed_mix.usage().collect()) != set(mixture.usage().collect())


def test_handles_edge_cases_and_duplicate_rows_and_preserves_columns(spark):
    rows = [(None, text, "a") for text in EDGE_CASE_TEXTS] + [
        (1, " twice  over\n", None)
    ] * 2
    rows += [(2, "unweighted", "z")]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "offset", "taken", "spans", "number"
    )
    mixed = mix_sources(
        docs, {"a": 1, None: 1}, total_share=9, max_epochs=2, block_words=3
    )
    assert mixed.usage().count() == len(rows)
    assert mixed.documents().columns == docs.columns
    expected = [
        text for _, text, source in rows * 2 if split_words(text) and source != "z"
    ]
    assert Counter(row.text for row in mixed.documents().collect()) == Counter(expected)


def test_empty_input_returns_empty_mixture(spark):
    mixed = mix_sources(spark.createDataFrame([], DOCS_SCHEMA), cycle_weights(1))
    assert (
        mixed.usage().isEmpty()
        and mixed.documents().isEmpty()
        and mixed.blocks().isEmpty()
    )


def test_rejects_high_cardinality_source_column(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 3)
    with pytest.raises(ValueError, match="more than 3 sources"):
        mix_sources(spark.createDataFrame(ROWS, DOCS_SCHEMA), cycle_weights(1))
