"""Tests for the Jaccard similarity join, checked against brute-force comparison of all pairs."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adtally.llm.arrays import counts_to_offsets
from adtally.llm.jaccard import BlockingConfig, drop_near_duplicates, jaccard_join
from adtally.llm.overlap import find_component_roots, count_overlaps
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    prose,
    reference_shingles,
    with_conflicting_columns,
)

TINY_BLOCKS = BlockingConfig(text_bytes=9000, tile_rows=6, tile_entries=400)


def make_corpus() -> list[str | None]:
    """Build exact duplicates, near duplicates around the threshold, a long chain and shared passages."""
    texts = [mutate_text(prose(90 + 9 * (n % 7), n % 7), n % 5, n) for n in range(70)]
    texts += [mutate_text(prose(120, "crowd"), 1, n) for n in range(60)] + [
        prose(30, "copy")
    ] * 40
    chain_words = prose(400, "chain").split()
    texts += [
        " ".join(chain_words[start : start + 74]) for start in range(300, -1, -10)
    ]
    texts += [f"{prose(60, 'passage')} {prose(n, n)}" for n in range(0, 60, 3)]
    texts += [
        "A b C",
        "a  B\nc",
        "É b c",
        "é b c",
        "a b c d",
        "x " * 9,
        "x " * 5,
        *EDGE_CASE_TEXTS * 2,
    ]
    return texts


def reference_edges(texts, threshold):
    shingles = [reference_shingles(text) for text in texts]
    return {
        (a, b): len(shingles[a] & shingles[b])
        for a, b in combinations(range(len(shingles)), 2)
        if shingles[a]
        and len(shingles[a] & shingles[b])
        >= Fraction(str(threshold)) * len(shingles[a] | shingles[b])
    }


def reference_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


@pytest.mark.parametrize(
    ("threshold", "blocking"),
    [(0.75, BlockingConfig()), (0.75, TINY_BLOCKS), (0.4, TINY_BLOCKS)],
)
def test_components_and_edges_match_brute_force(spark, threshold, blocking):
    texts = make_corpus()
    edges = reference_edges(texts, threshold)
    components = reference_components(len(texts), edges)
    degrees = Counter(sum(edges, ()))
    join = jaccard_join(documents(spark, texts), threshold, blocking=blocking)
    assert sorted(join.classes().collect()) == [
        (n, len(reference_shingles(text)), components[n], degrees[n])
        for n, text in enumerate(texts)
    ]
    canonical_ids = dict(join.members().collect())
    assert all(
        reference_shingles(texts[n]) == reference_shingles(texts[canonical_id])
        for n, canonical_id in canonical_ids.items()
    )
    expected_edges = {
        (*sorted((canonical_ids[a], canonical_ids[b])), overlap)
        for (a, b), overlap in edges.items()
        if canonical_ids[a] != canonical_ids[b]
    }
    assert sorted(row[:3] for row in join.links().collect()) == sorted(expected_edges)


def test_keeps_one_document_per_component_across_tiles(spark):
    texts = make_corpus()
    deduplicated_rows = drop_near_duplicates(
        documents(spark, texts), blocking=TINY_BLOCKS
    ).collect()
    root_ids = set(reference_components(len(texts), reference_edges(texts, 0.75)))
    assert sorted(deduplicated_rows) == [(n, texts[n]) for n in sorted(root_ids)]


def test_threshold_is_inclusive_and_long_text_is_not_truncated(spark):
    words = prose(60, 1).split()
    long_prefix = prose(60_000, 2)
    texts = [" ".join(words[:34]), " ".join(words[:44]), " ".join(words[:26])]
    texts += [f"{long_prefix} {prose(30_000, seed)}" for seed in (3, 4)] + [
        f"{long_prefix} {prose(29_000, 4)}"
    ]
    actual = sorted(jaccard_join(documents(spark, texts)).classes().collect())
    assert [row.component_id for row in actual] == [0, 0, 2, 3, 4, 4]


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [(5, "a b"), (5, "a b"), (None, "A B"), (None, "alone"), (5, "other")]
    rows += [(6, None)] * 2
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string"), "digest", "node"
    )
    assert Counter(map(tuple, jaccard_join(docs).classes().collect())) == {
        (5, 1, 5, 2): 2,
        (None, 1, 5, 2): 1,
        (None, 1, None, 0): 1,
        (5, 1, 5, 0): 1,
        (6, 0, 6, 0): 2,
    }
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [rows[0], *rows[3:6]]
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).classes().collect() == []


@pytest.mark.parametrize("density", [0.002, 0.03, 0.5])
def test_block_product_matches_dense_product(density):
    rng = np.random.default_rng(1)
    left, right = (rng.random((num_rows, 2500)) < density for num_rows in (90, 70))
    blocks = [
        (np.nonzero(matrix)[1] * 7919, counts_to_offsets(matrix.sum(axis=1)))
        for matrix in (left, right)
    ]
    assert (count_overlaps(*blocks) == left.astype(int) @ right.T).all()


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
@settings(deadline=None)
def test_root_is_smallest_node_in_connected_component(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    assert find_component_roots(20, left, right).tolist() == reference_components(
        20, edges
    )
