"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Overlaps are computed by multiplying the incidence matrix by its transpose, tile by tile:

1. `incidence` counts all shingles and prunes the columns and rows that cannot produce a match.
2. Identical sets are deduplicated. Rows are sorted to keep similar ones close together, then split
   into tiles of bounded size, so a large cluster of near duplicates spans many tiles.
3. Two sets can only match if their sizes are close and they share one of their rarest shingles
   (length and prefix filtering, Xiao et al., 2008). A row is replicated only to tiles that contain
   such a candidate.
4. A task multiplies the candidate rows of a tile pair and discards pairs whose overlap is below the
   minimum required for their sizes. Each pair of rows belongs to exactly one tile pair.

Shingles are compared by 64-bit hashes. Nothing is sampled or capped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    array_sort,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    size,
    zeroifnull,
)

from adtally.llm.arrays import counts_to_offsets
from adtally.llm.frames import (
    build_row_key,
    deduplicate_by_key,
    materialize_and_clean_shuffle,
    repartition_by_keys,
    unnest_columns,
    nest_columns,
)
from adtally.llm.incidence import build_incidence_rows
from adtally.llm.overlap import find_component_roots, count_overlaps
from adtally.llm.words import SHINGLE_WORDS
from adtally.operators.graph import connected_components
from adtally.operators.joins import join_lookup
from adtally.operators.ordered import with_running_totals
from adtally.storage.scratch import release_materialized

DEFAULT_SIMILARITY_THRESHOLD = 0.75


@dataclass(frozen=True)
class BlockingConfig:
    """Per-task size limits. They affect memory use and speed, but never the result."""

    text_bytes: int = 6 << 20
    tile_rows: int = 512
    tile_entries: int = 1 << 19


@dataclass(frozen=True)
class JaccardJoin:
    """A prepared join: `rows` has one row per document, `sets` one per distinct candidate set."""

    rows: DataFrame
    sets: DataFrame
    threshold: Fraction
    id_col: str

    def members(self) -> DataFrame:
        """Return each document's id and `representative_id`, the smallest id with the same set."""
        return self._per_document(self.sets.select("digest", "leader")).select(
            col("key.id").alias(self.id_col),
            col("leader.id").alias("representative_id"),
        )

    def links(self) -> DataFrame:
        """Return similar pairs of representatives: `left_id`, `right_id`, `overlap`, `jaccard`."""

        def score_pairs(
            candidates: pa.Table,
            left: np.ndarray,
            right: np.ndarray,
            overlap: np.ndarray,
        ) -> dict:
            ids = pc.struct_field(candidates["leader"], "id")
            sizes = candidates["size"].to_numpy()
            jaccard = overlap / (sizes[left] + sizes[right] - overlap)
            return dict(
                a=ids.take(left), b=ids.take(right), overlap=overlap, jaccard=jaccard
            )

        id_type = self.sets.select("leader.id").dtypes[0][1]
        schema = f"a {id_type}, b {id_type}, overlap bigint, jaccard double"
        pairs_df = self._products(
            self.sets.withColumn("label", col("node")), score_pairs, schema
        )
        sorted_ids = array_sort(array("a", "b"))
        left_id = sorted_ids[0].alias("left_id")
        right_id = sorted_ids[1].alias("right_id")
        return pairs_df.select(left_id, right_id, "overlap", "jaccard")

    def classes(self) -> DataFrame:
        """Return each document's id, `n_shingles`, `component_id` and `n_links`.

        `component_id` is the smallest id in the connected component. `n_links` counts the similar
        documents, including exact duplicates. Tasks emit trees and counts instead of all pairs.
        """
        roots_df = self._ties(self.sets.withColumn("label", col("node")))
        counts_df = roots_df.groupBy("node").agg(F.sum("links").alias("links"))
        link_count = (zeroifnull("links") + col("copies") - 1).alias("links")
        leaders_df = _assign_component_leaders(self._components(roots_df)).join(
            counts_df, "node", "left"
        )
        return self._per_document(
            leaders_df.select("digest", "leader", link_count)
        ).select(
            col("key.id").alias(self.id_col),
            col("size").alias("n_shingles"),
            col("leader.id").alias("component_id"),
            zeroifnull("links").alias("n_links"),
        )

    def redundant_keys(self) -> DataFrame:
        """Return every document `key` except the smallest in each connected component.

        Rows that are already connected need not be compared. Adjacent tiles are processed first, so
        the number of tile products is only linear in the size of a dense near-duplicate cluster.
        """
        nearby_roots_df = self._ties(
            self.sets.withColumn("label", col("node")), nearby=True
        )
        components_df = materialize_and_clean_shuffle(self._components(nearby_roots_df))
        labels_df = components_df.selectExpr("node", "component AS label")
        distant_roots_df = self._ties(self.sets.join(labels_df, "node"), nearby=False)
        edges_df = join_lookup(
            distant_roots_df, labels_df.toDF("node", "child"), ["node"]
        )
        edges_df = join_lookup(edges_df, labels_df.toDF("root", "parent"), ["root"])
        contracted_df = components_df.selectExpr(
            "component AS node", "digest", "leader"
        )
        leaders_df = _assign_component_leaders(
            connected_components(contracted_df, edges_df)
        ).select("digest", "leader")
        return self._per_document(leaders_df).filter("key != leader").select("key")

    def _per_document(self, per_set_df: DataFrame) -> DataFrame:
        docs_df = self.rows.drop("shingles")
        candidates_df = join_lookup(
            docs_df.filter(isnotnull("digest")), per_set_df, ["digest"]
        )
        all_docs_df = candidates_df.unionByName(
            docs_df.filter(isnull("digest")), allowMissingColumns=True
        )
        return all_docs_df.withColumn("leader", coalesce("leader", "key"))

    def _components(self, roots_df: DataFrame) -> DataFrame:
        edges_df = roots_df.selectExpr("root AS parent", "node AS child")
        return connected_components(self.sets.drop("shingles"), edges_df)

    def _ties(self, sets_df: DataFrame, nearby: bool | None = None) -> DataFrame:
        """Return each matched `node` with its local `root` and count of `links`, per tile pair."""

        def find_local_components(
            candidates: pa.Table, left: np.ndarray, right: np.ndarray, _: np.ndarray
        ) -> dict:
            nodes = candidates["node"].to_numpy()
            copies = candidates["copies"].to_numpy()
            link_counts = np.zeros(len(nodes), np.int64)
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            roots = find_component_roots(len(nodes), left, right)
            has_links = link_counts > 0
            return {
                "node": nodes[has_links],
                "root": nodes[roots[has_links]],
                "links": link_counts[has_links],
            }

        schema = "node bigint, root bigint, links bigint"
        return materialize_and_clean_shuffle(
            self._products(sets_df, find_local_components, schema, nearby)
        )

    def _products(
        self,
        sets_df: DataFrame,
        build_output: Callable,
        schema: str,
        nearby: bool | None = None,
    ) -> DataFrame:
        threshold = self.threshold

        def multiply_tiles(candidates: pa.Table) -> pa.Table:
            candidates = candidates.sort_by("node")
            return pa.table(
                build_output(candidates, *_find_similar_pairs(candidates, threshold))
            )

        replicated_df = self.sets.join(
            _find_candidate_tiles(sets_df, threshold, nearby), "node"
        ).withColumns(
            {"first": least("tile", "other"), "second": greatest("tile", "other")}
        )
        tile_pairs = repartition_by_keys(replicated_df, "first", "second").groupBy(
            "first", "second"
        )
        return tile_pairs.applyInArrow(multiply_tiles, schema)


def _assign_component_leaders(sets_df: DataFrame) -> DataFrame:
    """Set each row's `leader` to the smallest key in its `component`."""
    leaders_df = sets_df.groupBy("component").agg(F.min("leader").alias("leader"))
    return join_lookup(sets_df.drop("leader"), leaders_df, ["component"], "inner")


def _find_candidate_tiles(
    sets_df: DataFrame, threshold: Fraction, nearby: bool | None
) -> DataFrame:
    """Pair each `node` with every `other` tile that may hold a match with a different `label`.

    The entire overlap of two sets lies at or after their rarest shared shingle. At threshold t, it
    must be at least t times the size of the larger set and 2t / (1 + t) times that of the smaller.
    `nearby` selects a set's own and adjacent tiles if True, the rest if False, and all if None.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    suffix_length = col("shared") - col("place")
    prefix = expr(
        f"slice(shingles, 1, size(shingles) - (size * {numerator} - 1) DIV {denominator})"
    )
    prefixes_df = (
        sets_df.select(
            "node", "tile", "size", "label", size("shingles").alias("shared"), prefix
        )
        .toDF("node", "tile", "size", "label", "shared", "prefix")
        .select("*", posexplode("prefix").alias("place", "shingle"))
        .withColumn(
            "early",
            suffix_length.cast("bigint") * (numerator + denominator)
            >= col("size") * 2 * numerator,
        )
    )
    inverted_index_df = prefixes_df.groupBy("shingle", col("tile").alias("other")).agg(
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        F.min("label").alias("low_label"),
        F.max("label").alias("high_label"),
        bool_or("early").alias("any_early"),
    )
    if nearby:
        inverted_index_df = inverted_index_df.withColumn(
            "tile", expr("explode(sequence(other - 1, other + 1))")
        )
        joined_df = join_lookup(
            prefixes_df, inverted_index_df, ["shingle", "tile"], "inner"
        )
    elif nearby is None:
        joined_df = join_lookup(prefixes_df, inverted_index_df, ["shingle"], "inner")
    else:
        labels_df = inverted_index_df.groupBy("shingle").agg(
            expr("min(low_label) < max(high_label) AS mixed")
        )
        inverted_index_df = join_lookup(
            inverted_index_df, labels_df.filter("mixed"), ["shingle"], "left_semi"
        )
        joined_df = join_lookup(
            prefixes_df, inverted_index_df, ["shingle"], "inner"
        ).filter("abs(tile - other) > 1")
    candidates_df = joined_df.filter(
        f"""(early OR any_early) AND (label != low_label OR label != high_label)
        AND largest * {denominator} >= size * {numerator} AND smallest * {numerator} <= size * {denominator}"""
    )
    return candidates_df.select("node", "other").distinct()


def _find_similar_pairs(
    candidates: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Return the row indices and overlaps of similar pairs within one tile or between two."""
    tiles = candidates["tile"].to_numpy()
    sizes = candidates["size"].to_numpy()
    right_start = int(np.searchsorted(tiles, tiles[-1]))
    sides = slice(right_start or None), slice(right_start, None)
    blocks = [
        (
            pc.list_flatten(rows).to_numpy(),
            counts_to_offsets(pc.list_value_length(rows).to_numpy()),
        )
        for rows in (candidates["shingles"][side] for side in sides)
    ]
    overlaps = count_overlaps(*blocks)
    min_scaled_overlap = (
        np.add.outer(sizes[sides[0]], sizes[sides[1]]) * threshold.numerator
    )
    is_similar = (
        overlaps * (threshold.numerator + threshold.denominator) >= min_scaled_overlap
    )
    left, right = np.nonzero(is_similar if right_start else np.triu(is_similar, 1))
    return left, right + right_start, overlaps[left, right]


def _build_tiled_sets(incidence_df: DataFrame, blocking: BlockingConfig) -> DataFrame:
    """Return the distinct candidate sets, each with its `node` id, `tile`, `leader` and `copies`.

    Sets are sorted by their minimum and maximum hash, which similar sets tend to share.
    """
    min_weight = max(blocking.tile_entries // blocking.tile_rows, 1)
    distinct_df = (
        incidence_df.filter(isnotnull("digest"))
        .groupBy("digest")
        .agg(
            F.min("key").alias("key"),
            count("*").alias("copies"),
            F.max(array_min("shingles")).alias("low"),
            F.max(array_max("shingles")).alias("high"),
            greatest(F.max(array_size("shingles")), lit(min_weight)).alias("weight"),
        )
    )
    tiled_df = with_running_totals(
        distinct_df, [], ["low", "high", "digest"], ["weight"]
    ).selectExpr(
        "key",
        "copies",
        "running_weight AS node",
        f"(running_weight - weight) DIV {blocking.tile_entries} AS tile",
    )
    shingles_df = deduplicate_by_key(incidence_df.filter(isnotnull("shingles")), "key")
    return shingles_df.join(tiled_df, "key").withColumnRenamed("key", "leader")


def jaccard_join(
    docs: DataFrame,
    threshold: float = DEFAULT_SIMILARITY_THRESHOLD,
    width: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    blocking: BlockingConfig = BlockingConfig(),
) -> JaccardJoin:
    """Match documents whose `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Texts are tokenized on ASCII whitespace, with A to Z lowercased, and are never truncated. A text
    shorter than `width` words is a single shingle. Null or blank texts have none and never match.

    Every row is a separate document, so duplicate rows match each other. A row with a null id is
    matched normally, but supplies the component id only if no other row can. Other columns are
    ignored, and empty input produces empty results.
    """
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    if not 0 < exact_threshold <= 1 or width < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the width at least 1"
        )
    texts_df = docs.select(
        build_row_key(id_col, text_col).alias("key"), col(text_col).alias("text")
    )
    incidence_df = materialize_and_clean_shuffle(
        build_incidence_rows(texts_df, width, exact_threshold, blocking.text_bytes)
    )
    return JaccardJoin(
        incidence_df,
        materialize_and_clean_shuffle(_build_tiled_sets(incidence_df, blocking)),
        exact_threshold,
        id_col,
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = DEFAULT_SIMILARITY_THRESHOLD,
    width: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Keep the document with the smallest id in each `jaccard_join` component, with all columns.

    Documents with no words are singleton components. Rows with the same id and text are
    deduplicated.
    """
    join = jaccard_join(docs, threshold, width, id_col, text_col, blocking)
    duplicate_keys_df = materialize_and_clean_shuffle(join.redundant_keys())
    release_materialized(join.rows, join.sets)
    distinct_df = deduplicate_by_key(
        nest_columns(docs, key=build_row_key(id_col, text_col)), "key"
    )
    return unnest_columns(distinct_df.join(duplicate_keys_df, "key", "left_anti"))
