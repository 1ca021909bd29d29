"""Tests for exact nearest-neighbor search against a brute-force reference."""

import numpy as np
import pytest

from adtally.llm import search
from adtally.llm.search import TilingConfig, quantize, top_k
from tests.llm.corpus import with_conflicting_columns

INTEGER_VECTOR_SCHEMA = "vec_id long, embedding array<long>"
TINY_TILES = TilingConfig(
    block_queries=7, shard_rows=12, tile_queries=3, merge_fan_in=3
)


def brute_force_knn(queries, corpus, k):
    neighbors = []
    for query_id, query in queries:
        scored = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in corpus
            if vec_id != query_id
        ]
        neighbors += [
            (query_id, i + 1, vec_id, -neg_score)
            for i, (neg_score, vec_id) in enumerate(sorted(scored)[:k])
        ]
    return sorted(neighbors)


@pytest.mark.parametrize("tiling", [TilingConfig(), TINY_TILES])
def test_top_k_with_ties_matches_brute_force_across_tilings(spark, tiling):
    vectors = np.random.default_rng(0).integers(-1, 2, (150, 3)).tolist()
    rows = [
        (n - 20, vector if n % 3 else [1, 1, 1]) for n, vector in enumerate(vectors)
    ]
    corpus_df = with_conflicting_columns(
        spark.createDataFrame(rows, INTEGER_VECTOR_SCHEMA), "vector", "shard", "score"
    )
    actual = top_k(
        corpus_df.filter("vec_id % 5 = 0"), corpus_df, 6, tiling=tiling
    ).collect()
    assert sorted(actual) == brute_force_knn(
        [row for row in rows if row[0] % 5 == 0], rows, 6
    )


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, [0.5, -0.0001]),
        (0, [0.5, -0.0001]),
        (1, [1.0]),
        (1, [1.0]),
        (2, []),
        (3, None),
    ]
    rows += [(4, [nan, 1.0]), (5, [-inf, 1.0]), (6, [None, 1.0]), (None, [1.0])]
    rows += [(7, [0.0, 1.0, 9.0])]
    raw_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    quantized_df = raw_df.withColumn("embedding", quantize("embedding", 1024))
    assert sorted(
        top_k(quantized_df.filter("vec_id IN (0, 3, 4)"), quantized_df).collect()
    ) == [
        (0, 1, 1, 512 * 1024),
        (0, 2, 1, 512 * 1024),
        (0, 3, 2, 0),
        (0, 4, 7, -1024),
    ]
    assert top_k(
        raw_df.filter("vec_id = 7"), raw_df, 1, exclude_self=False
    ).collect() == [(7, 1, 7, 82.0)]


def test_scores_are_exact_beyond_double_precision_and_saturate_at_int64_max(spark):
    large = (1 << 31) + 1
    rows = [(0, [large, 1]), (1, [large, 0]), (2, [large, 1]), (3, [1 << 62])]
    corpus_df = spark.createDataFrame(rows, INTEGER_VECTOR_SCHEMA)
    actual = sorted(top_k(corpus_df.filter("vec_id = 0"), corpus_df).collect())
    assert [row[2:] for row in actual] == [
        (3, (1 << 63) - 1),
        (2, large * large + 1),
        (1, large * large),
    ]


def test_empty_queries_or_corpus_returns_no_rows(spark):
    vectors_df = spark.createDataFrame([(1, [1])], INTEGER_VECTOR_SCHEMA)
    empty_df = spark.createDataFrame([], INTEGER_VECTOR_SCHEMA)
    assert (
        top_k(vectors_df, empty_df).collect()
        == top_k(empty_df, vectors_df).collect()
        == []
    )


def test_heavily_duplicated_row_fills_top_k_without_oversized_shards(
    spark, monkeypatch
):
    original_search_shard = search._search_shard

    def search_shard_with_row_limit(query_block, shard, *args):
        if len(shard) > 100:
            raise MemoryError(f"a shard of {len(shard)} rows")
        return original_search_shard(query_block, shard, *args)

    monkeypatch.setattr(search, "_search_shard", search_shard_with_row_limit)
    ids_df = spark.range(20_000).selectExpr("IF(id < 50, id, 47) AS vec_id")
    corpus_df = ids_df.selectExpr("vec_id", "array(vec_id, 1L) AS embedding")
    actual = (
        top_k(corpus_df.filter("vec_id = 1"), corpus_df, 5).orderBy("rank").collect()
    )
    assert [(row.vec_id, row.score) for row in actual] == [
        (49, 50),
        (48, 49),
        *[(47, 48)] * 3,
    ]
