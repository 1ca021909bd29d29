"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory with the labelled
documents used to train the classifiers. Its output is written as Parquet to shared cluster storage
and read back as the next stage's `docs`, so losing an executor only recomputes part of one stage.

Every stage accepts nulls in any column, duplicate rows, texts of any length and extra columns, and
returns no rows for empty input. All stages except the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from adtally.llm import queries
from adtally.llm.frames import (
    read_table,
    materialize_and_clean_shuffle,
    unnest_columns,
    nest_columns,
)
from adtally.llm.jaccard import drop_near_duplicates
from adtally.llm.packing import pack_pieces
from adtally.llm.quality import grade_documents
from adtally.llm.toxicity import score_toxicity
from adtally.storage.scratch import release_materialized, tracked_steps


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept."""
    scored_df = score_toxicity(
        nest_columns(docs, text=col("text")),
        queries.train_toxicity_model(spark, sf_dir),
    )
    return unnest_columns(
        scored_df.filter(col("toxicity") < queries.PROBABILITY_THRESHOLD)
    )


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. Null texts are graded as empty strings."""
    model = queries.train_quality_model(spark, sf_dir)
    graded_df = grade_documents(
        nest_columns(docs, text=col("text")), model, queries.PASSING_GRADE
    )
    return unnest_columns(
        graded_df.filter(col("tail_probability") >= queries.PROBABILITY_THRESHOLD)
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the smallest id per group and all documents without words."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights.

    A document appears once per epoch that samples it, with the sampled words as its text. Documents
    without words are dropped, and null is treated as a separate source.
    """
    mixed_df = queries.build_training_mixture(docs).documents()
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates, into one row per piece with token `ids`."""
    return pack_pieces(queries.build_training_chunks(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_junk),
    ("near_duplicates", drop_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed pieces.

    Once a stage is materialized, its intermediate results and the previous output are released.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        with tracked_steps() as steps:
            result_df = stage(spark, docs, sf_dir)
        docs = materialize_and_clean_shuffle(result_df)
        release_materialized(*previous_outputs, *steps)
        previous_outputs = [docs]
    return docs
