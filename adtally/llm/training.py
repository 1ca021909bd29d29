"""Sample labelled documents for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from adtally.llm.arrays import release_unused_memory
from adtally.llm.frames import materialize_and_clean_shuffle
from adtally.operators.frames import union_by_name
from adtally.storage.scratch import release_materialized

NUM_FOLDS = 5
MAX_LABELS = 32


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return true for the 20% of ids held out for evaluation and never used for training."""
    return coalesce(crc32(col(id_col).cast("string")) % NUM_FOLDS == 0, lit(False))


@dataclass(frozen=True)
class SampleLimit:
    """The maximum number of rows and text bytes collected for training."""

    rows: int = 6000
    text_bytes: int = 32 << 20


@dataclass(frozen=True)
class Sample:
    """Full `texts` and their `labels`, with per-label document `totals` from before sampling."""

    texts: pa.Array | pa.ChunkedArray
    labels: np.ndarray
    totals: dict[int, int]


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    id_col: str,
    text_col: str,
    sample_limit: SampleLimit,
) -> Sample:
    """Take a stratified sample by id hash, dividing `sample_limit` equally among the labels.

    Rows with a null id or label are dropped. An id with multiple labels gets the highest one, a
    null text is treated as empty, and identical texts are deduplicated within each label.
    """
    doc_id = col(id_col).alias("id")
    valid_labels_df = labels.select(
        doc_id, col(label_col).cast("int").alias("label")
    ).dropna()
    labelled_df = valid_labels_df.groupBy("id").agg(F.max("label").alias("label"))
    labelled_df = materialize_and_clean_shuffle(
        labelled_df.join(docs.select(doc_id).distinct(), "id")
    )
    label_counts = dict(
        labelled_df.groupBy("label").count().orderBy("label").take(MAX_LABELS + 1)
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"{label_col} has more than {MAX_LABELS} values")
    rows_per_label, bytes_per_label = (
        limit // max(len(label_counts), 1)
        for limit in (sample_limit.rows, sample_limit.text_bytes)
    )

    hash_fraction = pmod(xxhash64("id"), lit(1 << 52)) / (1 << 52)
    # Prefilter to about twice the target row count to keep the top-k step small.
    candidate_dfs = (
        labelled_df.filter(
            (col("label") == label) & (hash_fraction * count < 2 * rows_per_label + 20)
        )
        for label, count in label_counts.items()
    )
    sampled_df = union_by_name(
        [
            labelled_df.limit(0),
            *(df.orderBy(hash_fraction).limit(rows_per_label) for df in candidate_dfs),
        ]
    )
    texts_df = materialize_and_clean_shuffle(
        docs.select(doc_id, coalesce(col(text_col), lit("")).alias("text"))
        .join(broadcast(sampled_df), "id")
        .filter(octet_length("text") <= bytes_per_label)
        .select(xxhash64("label", "text").alias("turn"), "label", "text")
        .distinct()
    )
    sizes = (
        texts_df.select("turn", "label", octet_length("text"))
        .orderBy("turn")
        .take(sample_limit.rows)
    )
    remaining_bytes = dict.fromkeys(label_counts, bytes_per_label)
    selected_hashes = []
    for row_hash, label, size in sizes:
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_hashes.append(row_hash)
    selected_df = docs.sparkSession.createDataFrame(
        pa.table({"turn": pa.array(selected_hashes, pa.int64())})
    )
    table = texts_df.join(broadcast(selected_df), "turn").toArrow().sort_by("turn")
    release_materialized(labelled_df, texts_df)
    release_unused_memory()
    return Sample(table["text"], table["label"].to_numpy(), label_counts)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)
