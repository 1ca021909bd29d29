"""Exact top-k maximum inner product search.

Queries are hash-partitioned into blocks and the corpus into shards, both of bounded size, so
neither side is broadcast. Each task multiplies one block by one shard in tiles and keeps the top k
per query using partial selection. The per-shard results are then merged by tree reduction.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    floor,
    forall,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

_MAX_SCORE = (1 << 63) - 1


@dataclass(frozen=True)
class TilingConfig:
    """Partitioning and tiling settings. These affect memory use and speed, never the result."""

    block_queries: int = 16384
    shard_rows: int = 8192
    tile_queries: int = 128
    merge_fan_in: int = 32


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component x to the integer floor(scale * x), or null if x is not finite."""
    return transform(
        vector, lambda x: when(_is_finite(x), floor(x.cast("double") * scale))
    )


def _is_finite(component: Column) -> Column:
    # Spark sorts NaN above infinity, so one comparison rules out both.
    return isnotnull(component) & (F.abs(component.cast("double")) < float("inf"))


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_self: bool = True,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return up to `k` corpus rows with the highest inner product for each query.

    The output columns are `query_id`, `rank` (1-based), the corpus id (`id_col`) and `score`.
    Ties are broken by ascending id. With `exclude_self`, rows with the query's id are excluded.
    Integer vectors produce exact integer scores, clamped to 64 bits; other types produce doubles.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are treated as zero-padded. Queries are deduplicated by id and vector, so an id with
    two distinct vectors gets two result lists. Duplicate corpus rows count as separate candidates.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1 or tiling.merge_fan_in < 2:
        raise ValueError("k must be at least 1 and the merge's fan-in at least 2")
    is_integral = all(
        isinstance(df.select(vector_col).schema[0].dataType.elementType, IntegralType)
        for df in (queries, corpus)
    )
    sql_type = "bigint" if is_integral else "double"

    def select_valid_rows(df: DataFrame) -> DataFrame:
        vector = col(vector_col).cast(f"array<{sql_type}>").alias("vector")
        vectors_df = df.select(col(id_col).cast("bigint").alias("id"), vector)
        return vectors_df.filter(isnotnull("id") & forall("vector", _is_finite))

    def assign_bucket(num_buckets: int) -> Column:
        return pmod(xxhash64("id", "vector"), lit(num_buckets)).cast("int")

    def explode_buckets(num_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(num_buckets - 1)))

    query_df = select_valid_rows(queries).distinct()
    corpus_df = _limit_duplicates(select_valid_rows(corpus), k)
    num_blocks = max(ceil(query_df.count() / tiling.block_queries), 1)
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        ceil(corpus.count() / tiling.shard_rows), ceil(parallelism / num_blocks)
    )
    query_df = query_df.withColumns(
        {"version": xxhash64("vector"), "block": assign_bucket(num_blocks)}
    )
    query_df = query_df.withColumn("shard", explode_buckets(num_shards))
    corpus_df = corpus_df.withColumn("shard", assign_bucket(num_shards)).withColumn(
        "block", explode_buckets(num_blocks)
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(
            block, shard.sort_by("id"), k, exclude_self, tiling.tile_queries
        )

    schema = f"id bigint, version bigint, shard int, best array<struct<loss:{sql_type}, id:bigint>>"
    cogrouped = query_df.groupBy("block", "shard").cogroup(
        corpus_df.groupBy("block", "shard")
    )
    top_k_df = _merge_top_k(
        cogrouped.applyInArrow(search, schema), num_shards, k, tiling.merge_fan_in
    )
    return top_k_df.select("id", posexplode("best").alias("place", "hit")).select(
        col("id").alias("query_id"),
        (col("place") + 1).alias("rank"),
        col("hit.id").alias(id_col),
        (0 - col("hit.loss")).alias("score"),
    )


def _limit_duplicates(rows: DataFrame, k: int) -> DataFrame:
    """Keep at most k copies of each row.

    Extra copies cannot reach the top k, and would cause skew by all hashing to the same shard.
    """
    counts_df = rows.groupBy("id", "vector").agg(
        least(count("*"), lit(k)).alias("times")
    )
    repeated_id = explode(array_repeat("id", col("times").cast("int")))
    return counts_df.select(repeated_id.alias("id"), "vector")


def _merge_top_k(
    top_k_df: DataFrame, num_shards: int, k: int, fan_in: int
) -> DataFrame:
    """Merge each query's per-shard top-k lists, `fan_in` at a time.

    `loss` is the negated score, so an ascending sort puts the highest score first.
    """
    merged_hits = F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias("best")
    while num_shards > 1:
        parent_shard = expr(f"shard DIV {fan_in}").alias("shard")
        top_k_df = top_k_df.groupBy("id", "version", parent_shard).agg(merged_hits)
        num_shards = ceil(num_shards / fan_in)
    return top_k_df


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_self: bool, tile_queries: int
) -> pa.Table:
    """Return each query's top k hits within a shard. The shard must be sorted by id."""
    queries = _to_matrix(block["vector"])
    candidates = _to_matrix(shard["vector"])
    num_dims = min(queries.shape[1], candidates.shape[1])
    query_ids = block["id"].to_numpy()
    candidate_ids = shard["id"].to_numpy()
    exact_dtype = _choose_exact_dtype(queries, candidates, num_dims)
    candidates_t = candidates[:, :num_dims].T.astype(exact_dtype)
    tile_results = []
    for start in range(0, max(len(queries), 1), tile_queries):
        tile = slice(start, start + tile_queries)
        scores = _as_scores(
            queries[tile, :num_dims].astype(exact_dtype) @ candidates_t, queries.dtype
        )
        candidate_mask = (query_ids[tile, None] != candidate_ids) | (not exclude_self)
        row_idx, col_idx = _select_top_k(scores, candidate_mask, k)
        hits = pa.StructArray.from_arrays(
            [-scores[row_idx, col_idx], candidate_ids[col_idx]], ["loss", "id"]
        )
        offsets = np.searchsorted(row_idx, np.arange(len(scores) + 1)).astype(np.int32)
        tile_results.append(pa.ListArray.from_arrays(offsets, hits))
    return block.select(["id", "version", "shard"]).append_column(
        "best", pa.concat_arrays(tile_results)
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _choose_exact_dtype(left: np.ndarray, right: np.ndarray, num_dims: int) -> type:
    """Return float64, or `object` if integer inner products could lose precision.

    float64 multiplies fastest and represents integer sums exactly up to 2 ** 53.
    """
    score_bound = num_dims * np.prod(
        [np.abs(matrix.astype(float)).max(initial=0) for matrix in (left, right)]
    )
    return np.float64 if left.dtype == np.float64 or score_bound < 2.0**52 else object


def _as_scores(products: np.ndarray, dtype: np.dtype) -> np.ndarray:
    if dtype == np.float64:
        return np.nan_to_num(products, copy=False)
    if products.dtype == object:
        products = np.clip(products, -_MAX_SCORE, _MAX_SCORE)
    return products.astype(np.int64)


def _select_top_k(
    scores: np.ndarray, candidate_mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top k scores where `candidate_mask` is true.

    Within a row, results are ordered by descending score, then by ascending column index.
    """
    if scores.shape[1] > k:
        scores[~candidate_mask] = (
            -np.inf if scores.dtype == np.float64 else -_MAX_SCORE - 1
        )
        kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
        is_above = scores > kth_score
        is_tied = scores == kth_score
        remaining_slots = k - is_above.sum(axis=1, keepdims=True)
        candidate_mask = candidate_mask & (
            is_above
            | is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
        )
    row_idx, col_idx = np.nonzero(candidate_mask)
    order = np.lexsort((-scores[row_idx, col_idx], row_idx))
    return row_idx[order], col_idx[order]
