"""Mix sources according to target weights, in blocks of a fixed number of words.

Each source's documents are concatenated in a pseudorandom order and split into blocks. Every
output shard samples multinomial source counts for its slots. A source's n-th draw is mapped to one
of its blocks by a pseudorandom permutation that changes with each pass (epoch) over the source,
and the blocks are joined to the slots by index. No block is reused until all have been used.

Only per-source totals are collected to the driver, and texts are not shuffled until requested.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from adtally.llm.draws import sample_slots
from adtally.llm.frames import (
    build_row_key,
    deduplicate_by_key,
    materialize_and_clean_shuffle,
    unnest_columns,
    with_offsets,
    nest_columns,
)
from adtally.llm.words import SPACE, WORD
from adtally.storage.scratch import release_materialized

# Weights are configured per source, so a column with higher cardinality is not a source column.
MAX_SOURCES = 100_000

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


def cycle_weights(*weights: float) -> Weights:
    """Assign weights round-robin to the sources, ordered by code point with null last."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def compute_capped_targets(
    sizes: Sequence[int],
    weights: Sequence[float],
    total_share: float,
    max_epochs: float,
) -> list[Fraction]:
    """Allocate `total_share` of the total size to the sources in proportion to their weights.

    Each source is capped at `max_epochs` times its size. Any excess is redistributed by weight.
    """
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    shares = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight
    }
    budget = Fraction(total_share) * sum(sizes)
    remaining_weight = sum(shares.values())
    targets = [Fraction(0)] * len(sizes)
    for source in sorted(shares, key=lambda source: sizes[source] / shares[source]):
        uncapped_target = budget * shares[source] / remaining_weight
        targets[source] = min(uncapped_target, Fraction(max_epochs) * sizes[source])
        budget = budget - targets[source]
        remaining_weight = remaining_weight - shares[source]
    return targets


@dataclass(frozen=True)
class Mixture:
    """A sampled mixture that can be read as usage statistics, documents or blocks."""

    rows: DataFrame
    text_col: str
    placed: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's `id`, `source`, `size`, `source_size`, `target` and `taken`.

        `taken` is the number of words sampled from the row.
        """
        taken_df = self.spans.groupBy("number", "offset", "size").agg(
            F.sum("length").alias("taken")
        )
        nonempty_df = self.placed.filter("size > 0").join(
            taken_df, ["number", "offset", "size"], "left"
        )
        all_df = nonempty_df.unionByName(
            self.placed.filter("size = 0"), allowMissingColumns=True
        )
        usage_df = all_df.select(
            "key.id", "source", "size", "source_size", "target", "taken"
        )
        return usage_df.fillna({"taken": 0})

    def documents(self) -> DataFrame:
        """Return each input row once per epoch that samples any of its words.

        A fully sampled text is unchanged. In a source's final, partial epoch, a text that overlaps
        unsampled blocks keeps only its sampled words.
        """
        doc_spans_df = self.spans.groupBy("key", "offset", "epoch", "size").agg(
            F.sum("length").alias("taken"),
            sort_array(collect_list(struct("start", "length"))).alias("spans"),
        )
        text = col("row")[self.text_col]
        words = regexp_extract_all(text, lit(f"{WORD}{SPACE}*"), 0)
        excerpt = array_join(
            flatten(_transform_spans(words, lambda _, sliced: sliced)), ""
        )
        output_text = when(col("taken") == col("size"), text).otherwise(excerpt)
        row = col("row").withField(f"`{self.text_col}`", output_text)
        return unnest_columns(self._with_rows(doc_spans_df).select(row.alias("row")))

    def blocks(self) -> DataFrame:
        """Return the training blocks: `source`, `epoch` and `words` for each `shard` and `slot`.

        Blocks are full, except for a source's last block and the block that reaches its target.
        """
        slot_cols = ("shard", "slot", "source", "epoch")
        span = struct(*slot_cols, "offset", "start", "length")
        doc_spans_df = self.spans.groupBy("key", "offset").agg(
            collect_list(span).alias("spans")
        )
        words = regexp_extract_all(col("row")[self.text_col], lit(WORD), 0)
        segments = _transform_spans(
            words, lambda span, sliced: span.withField("words", sliced)
        )
        ordered_words = sort_array(collect_list(struct("offset", "words")))["words"]
        segments_df = self._with_rows(doc_spans_df).select(inline(segments))
        return segments_df.groupBy(*slot_cols).agg(
            flatten(ordered_words).alias("words")
        )

    def _with_rows(self, doc_spans_df: DataFrame) -> DataFrame:
        return deduplicate_by_key(self.rows, "key").join(doc_spans_df, "key")


def _transform_spans(words: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply `func(span, span_words)` to each of the row's `spans`, splitting the text only once."""

    def map_spans(word_array: Column) -> Column:
        return transform(
            "spans",
            lambda span: func(
                span, F.slice(word_array, span["start"] + 1, span["length"])
            ),
        )

    return transform(array(words), map_spans)[0]


def mix_sources(
    docs_df: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_epochs: float = 4,
    block_words: int = 2048,
    shard_blocks: int = 1024,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> Mixture:
    """Sample `total_share` times the corpus word count, with at most `max_epochs` per source.

    Each source contributes exactly its target word count. Sources missing from `weights` contribute
    nothing. The result depends on the rows and `seed`, not on row order or partitioning.

    Null is a valid source and id. Null and blank texts have no words and are never sampled, while
    long texts can span multiple blocks. Rows with the same id, source and text are duplicates:
    each is counted, and an arbitrary one represents them all. Other columns are passed through.
    Empty input produces an empty mixture.
    """
    key = build_row_key(id_col, text_col, source_col)
    size = zeroifnull(regexp_count(col(text_col), lit(WORD))).cast("bigint")
    source = col(source_col).cast("string")
    sizes_df = materialize_and_clean_shuffle(
        docs_df.select(key.alias("key"), source.alias("source"), size.alias("size"))
    )
    source_plan = _plan_sources(sizes_df, weights, total_share, max_epochs)

    plan_df = docs_df.sparkSession.createDataFrame(source_plan)
    sort_hash = xxhash64("key", lit(seed))
    salted_df = sizes_df.join(broadcast(plan_df), expr("source <=> name")).withColumn(
        "lane", pmod(sort_hash, "lanes")
    )
    order_by = [sort_hash, "key"]
    offsets_df = materialize_and_clean_shuffle(
        with_offsets(salted_df, "number", "lane", order_by, col("size"), "offset")
    )
    release_materialized(sizes_df)

    sizes = source_plan["source_size"].to_numpy()
    quotas = source_plan["quota"].to_numpy()
    slots_df = sample_slots(
        docs_df.sparkSession, sizes, quotas, block_words, shard_blocks, seed
    )
    return Mixture(
        nest_columns(docs_df, key=key),
        text_col,
        offsets_df,
        _join_blocks(offsets_df, slots_df, block_words),
    )


def _plan_sources(
    sizes_df: DataFrame, weights: Weights, total_share: float, max_epochs: float
) -> pa.Table:
    totals_df = sizes_df.groupBy("source").agg(
        F.sum("size").alias("words"), count("*").alias("rows")
    )
    source_stats = totals_df.orderBy(asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(source_stats) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    names = [row.source for row in source_stats]
    sizes = [row.words for row in source_stats]
    weight_map = weights(names) if callable(weights) else weights
    targets = compute_capped_targets(
        sizes, [weight_map.get(n, 0) for n in names], total_share, max_epochs
    )
    return pa.table(
        {
            "name": pa.array(names, pa.string()),
            "number": pa.array(range(len(names)), pa.int64()),
            "source_size": pa.array(sizes, pa.int64()),
            "target": pa.array(map(float, targets), pa.float64()),
            "quota": pa.array(map(int, targets), pa.int64()),
            "lanes": pa.array((isqrt(row.rows) for row in source_stats), pa.int64()),
        }
    )


def _join_blocks(
    offsets_df: DataFrame, slots_df: DataFrame, block_words: int
) -> DataFrame:
    """Return each document's word span (`start` and `length`) for each sampled block it overlaps."""
    block_ids = expr(
        f"sequence(offset DIV {block_words}, (offset + size - 1) DIV {block_words})"
    )
    shift = col("block") * block_words - col("offset")
    start = greatest(shift, lit(0))
    stop = least(shift + col("words"), col("size"))
    return (
        offsets_df.filter("size > 0")
        .withColumn("block", explode(block_ids))
        .join(slots_df.hint("merge"), ["number", "block"])
        .withColumns({"start": start.cast("int"), "length": (stop - start).cast("int")})
        .filter("length > 0")
    )
