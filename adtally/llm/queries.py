"""Run the corpus operators with production settings on the full tables of a corpus directory."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    xxhash64,
)

from adtally.llm.extraction import extract_main_text
from adtally.llm.frames import read_table
from adtally.llm.jaccard import jaccard_join
from adtally.llm.mixing import Mixture, mix_sources, cycle_weights
from adtally.llm.packing import pack_pieces
from adtally.llm.quality import OrdinalModel, fit_quality, grade_documents
from adtally.llm.search import quantize, top_k
from adtally.llm.sharding import assign_shards, record_bytes
from adtally.llm.tokens import tokenize_and_chunk, resolve_tokenizer_path
from adtally.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from adtally.llm.training import is_held_out
from adtally.llm.warc import payload_digest, restore_pages, write_archives
from adtally.llm.warc_index import normalize_archives, read_index, read_records
from adtally.storage.scratch import scratch_path

SOURCE_WEIGHTS = (3, 1, 2)
MIXED_SHARE = 1.5
MAX_EPOCHS = 2

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
NUM_SHARDS = 24

VECTOR_SCALE = 1024
QUERY_SPACING = 100
NUM_NEIGHBOURS = 10

# Minimum quality rating for a document to be used in training.
PASSING_GRADE = 1

# Binary classifiers predict the more probable class.
PROBABILITY_THRESHOLD = 0.5


def get_reference_sql(name: str) -> str:
    """Return the equivalent DuckDB SQL for a query that can be expressed in plain SQL."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity network on the labelled documents that are not held out."""
    labels_df = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels_df)


def train_quality_model(spark: SparkSession, data_dir: str) -> OrdinalModel:
    """Train the quality model on the rated documents that are not held out."""
    ratings_df = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_quality(read_table(spark, data_dir, "documents"), ratings_df, "quality")


def build_training_mixture(docs_df: DataFrame) -> Mixture:
    """Sample 150% of the words, with round-robin source weights 3, 1, 2 and at most two epochs."""
    return mix_sources(docs_df, cycle_weights(*SOURCE_WEIGHTS), MIXED_SHARE, MAX_EPOCHS)


def build_training_chunks(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks that fit in a sequence, and add an `ids_crc32` checksum."""
    chunks_df = tokenize_and_chunk(
        docs_df, resolve_tokenizer_path(TOKENIZER, tokenizer_dir), SEQUENCE_TOKENS
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, make the archives seekable, and read back each page's record metadata."""
    archive_dir = scratch_path(spark, "archives")
    seekable_dir = scratch_path(spark, "seekable")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    if (
        failure := normalize_archives(spark, archive_dir, seekable_dir)
        .dropna(subset="error")
        .first()
    ):
        raise OSError(f"{failure.source}: {failure.error}")
    pages_df = restore_pages(
        read_records(read_index(spark, seekable_dir)),
        payload_bytes=octet_length("payload").cast("bigint"),
        payload_digest=payload_digest("payload"),
    )
    return pages_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the training mixture."""
    usage_df = build_training_mixture(read_table(spark, data_dir, "documents")).usage()
    return usage_df.selectExpr(
        "id AS doc_id", "size", "source_size", "target", "taken", "source"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th embedding, find the top 10 other embeddings by fixed-point inner product."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    vectors_df = vectors_df.withColumn("embedding", quantize("embedding", VECTOR_SCALE))
    return top_k(
        vectors_df.filter(col("vec_id") % QUERY_SPACING == 0),
        vectors_df,
        NUM_NEIGHBOURS,
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and the number of documents similar to it."""
    return jaccard_join(read_table(spark, data_dir, "documents")).classes()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    chunks_df = build_training_chunks(read_table(spark, data_dir, "documents"))
    return pack_pieces(chunks_df.drop("ids"), SEQUENCE_TOKENS)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    texts_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", length("text").cast("bigint"))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and its probability of passing as `score`."""
    docs_df = read_table(spark, data_dir, "documents")
    return grade_documents(
        docs_df, train_quality_model(spark, data_dir), PASSING_GRADE
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("tail_probability").alias("score"),
        (col("tail_probability") >= PROBABILITY_THRESHOLD)
        .cast("int")
        .alias("predicted"),
        (col("tail_probability") >= PROBABILITY_THRESHOLD).alias("keep"),
        "expected_grade",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    docs_df = read_table(spark, data_dir, "documents")
    return score_toxicity(docs_df, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= PROBABILITY_THRESHOLD).cast("int").alias("predicted"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in shards of roughly equal byte size, ordered by text hash."""
    records_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        record_bytes("text").alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        xxhash64("text").alias("text_hash"),
    )
    sharded_df = assign_shards(records_df, col("text_hash"), col("size"), NUM_SHARDS)
    shard_exprs = ("'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard")
    return sharded_df.selectExpr("doc_id", "size", "text_crc32", *shard_exprs)
