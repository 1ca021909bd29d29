"""Tests for the corpus queries and pipeline, using the sample corpus and edge-case rows."""

import html
import re
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from adtally.llm import queries
from adtally.llm.frames import read_table, materialize_and_clean_shuffle
from adtally.storage.scratch import tracked_steps
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_shingles,
    with_conflicting_columns,
    split_words,
)


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


def table(folder: str, table_name: str) -> dict[int, dict]:
    rows = pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
    return {next(iter(row.values())): row for row in rows}


def reference_groups(texts: dict[int, str]) -> dict[int, int]:
    shingles = {doc_id: reference_shingles(text) for doc_id, text in texts.items()}
    groups = {doc_id: doc_id for doc_id in texts}
    for left_id, left in shingles.items():
        for right_id, right in shingles.items():
            if (
                left
                and left_id < right_id
                and 7 * len(left & right) >= 3 * (len(left) + len(right))
            ):
                low, high = sorted((groups[left_id], groups[right_id]))
                groups = {
                    doc_id: low if group == high else group
                    for doc_id, group in groups.items()
                }
    return groups


@pytest.mark.parametrize("query", [queries.archived_pages, queries.nearest_embeddings])
def test_queries_match_reference_sql(spark, folder, query):
    with duckdb.connect() as connection:
        for table_name in ("pages", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{folder}/{table_name}.parquet'"
            )
        expected = pa.table(
            connection.sql(queries.get_reference_sql(query.__name__)).arrow()
        )
    assert_same_rows(query(spark, folder), expected)


def test_page_texts_extracts_exact_article_text(spark, folder):
    pages = table(folder, "pages")
    actual = queries.page_texts(spark, folder).collect()
    assert sorted(row.page_id for row in actual) == sorted(pages)
    for row in actual:
        article = re.search(
            "<article>(.*)</article>", pages[row.page_id]["html"], re.DOTALL
        )[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert (row.text, row.n_chars) == (text, len(text))


def test_near_duplicate_groups_match_brute_force(spark, folder):
    texts = {doc_id: row["text"] for doc_id, row in table(folder, "documents").items()}
    actual = queries.near_duplicate_groups(spark, folder).collect()
    assert {row.doc_id: row.component_id for row in actual} == reference_groups(texts)


def test_document_shards_are_balanced_by_size(spark, folder):
    docs = table(folder, "documents")
    sizes = Counter()
    actual = queries.document_shards(spark, folder).collect()
    for row in actual:
        text = docs.pop(row.doc_id)["text"].encode()
        assert (row.size, row.text_crc32, row.law) == (
            len(text) + 8,
            zlib.crc32(text),
            "bytes",
        )
        sizes[row.shard] += row.size
    target = sizes.total() / 24
    max_doc_size = max(row.size for row in actual)
    assert not docs
    assert all(
        abs(sizes[shard] - target) <= max_doc_size + target / 50 for shard in range(24)
    )


@pytest.mark.parametrize(
    ("query", "label", "least"),
    [
        (queries.toxicity_scores, "toxic", 0.9),
        (queries.quality_grades, "quality", 0.98),
    ],
)
def test_held_out_recall_meets_threshold_for_both_classes(
    spark, data_root, query, label, least
):
    folder = str(data_root / "sf0.1")
    labels = table(folder, "labels")
    rows = [
        row
        for row in query(spark, folder).collect()
        if row.held_out and row.doc_id in labels
    ]
    for true_class in (0, 1):
        predictions = [
            row.predicted for row in rows if labels[row.doc_id][label] == true_class
        ]
        assert predictions.count(true_class) / len(predictions) >= least


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_grades])
def test_held_out_labels_do_not_affect_scores(spark, data_root, tmp_path, query):
    folder = data_root / "sf0.001"
    labels = pq.read_table(folder / "labels.parquet")
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 5 == 0
        for doc_id in labels["doc_id"].to_pylist()
    ]
    flipped = {
        label: labels[label].to_numpy() ^ held_out for label in ("quality", "toxic")
    }
    pq.write_table(
        pa.table({"doc_id": labels["doc_id"], **flipped}), tmp_path / "labels.parquet"
    )
    pq.write_table(
        pq.read_table(folder / "documents.parquet"), tmp_path / "documents.parquet"
    )
    assert_same_rows(query(spark, str(tmp_path)), query(spark, str(folder)))


def test_each_stage_processes_full_output_of_previous_stage(spark, folder):
    docs_df = read_table(spark, folder, "documents")
    stage_outputs = []
    input_dtypes = docs_df.dtypes
    for stage_name, stage in corpus_pipeline.STAGES:
        docs_df = materialize_and_clean_shuffle(stage(spark, docs_df, folder))
        assert stage_name == "packing" or docs_df.dtypes == input_dtypes
        stage_outputs.append(docs_df.collect())
    non_toxic, high_quality, deduped, mixed, packed = stage_outputs

    labels = table(folder, "labels")
    clean_ids = {
        doc_id for doc_id, row in labels.items() if row["quality"] and not row["toxic"]
    }
    toxic_ids = {doc_id for doc_id, row in labels.items() if row["toxic"]}
    assert len(clean_ids & {row.doc_id for row in high_quality}) >= 0.98 * len(
        clean_ids
    )
    assert len(toxic_ids & {row.doc_id for row in non_toxic}) <= 0.2 * len(toxic_ids)
    assert all(
        labels[row.doc_id]["quality"] for row in high_quality if row.doc_id in labels
    )
    canonical_ids = set(
        reference_groups({row.doc_id: row.text for row in high_quality}).values()
    )
    assert sorted(deduped) == sorted(
        row for row in high_quality if row.doc_id in canonical_ids
    )
    words_in, words_out = (
        sum(len(split_words(row.text)) for row in rows) for rows in (deduped, mixed)
    )
    assert words_out == pytest.approx(1.5 * words_in, abs=20)
    assert all(row.n_chars == len(row.text) for row in mixed)
    first_piece_counts = Counter(row.doc_id for row in packed if not row.piece)
    assert first_piece_counts == Counter(row.doc_id for row in mixed)


def test_stages_handle_edge_case_rows_and_conflicting_columns(spark, data_root):
    folder = str(data_root / "sf0.001")
    sample_df = read_table(spark, folder, "documents")
    edge_case_df = spark.createDataFrame(
        [{"text": text} for text in EDGE_CASE_TEXTS], sample_df.schema
    )
    docs_df = with_conflicting_columns(
        sample_df.union(edge_case_df).union(edge_case_df),
        "toxicity",
        "tail_probability",
        "offset",
    )
    for stage_name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, folder)
        rows = result_df.collect()
        assert any(row.doc_id is None for row in rows)
        if stage_name != "packing":
            assert result_df.columns == docs_df.columns and {
                row.toxicity for row in rows
            } == {"mine"}


def test_empty_corpus_returns_no_sequences_and_retains_only_final_result(
    spark, folder, tmp_path
):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{folder}/{name}.parquet")[:0], tmp_path / f"{name}.parquet"
        )
    with tracked_steps() as retained_dfs:
        packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.collect() == []
    assert retained_dfs == [packed_df]
