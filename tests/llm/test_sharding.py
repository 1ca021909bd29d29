"""Tests for range sharding with sampled split points."""

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit

from adtally.llm import splitters
from adtally.llm.sharding import assign_shards, record_bytes, write_shards
from adtally.llm.splitters import compute_range_stats, split_ranges
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns


def skewed_df(spark):
    """Build a DataFrame where a third of the rows share a key and sizes grow steeply with the key."""
    key = "if(id % 3 = 0, 700, id DIV 4)"
    return spark.range(9000).selectExpr(
        "id AS doc_id", f"{key} AS k", f"{key} DIV 20 + 1 AS bytes"
    )


def assert_contiguous_slots(rows):
    counts = Counter(row.shard for row in rows)
    positions = sorted((row.shard, row.slot) for row in rows)
    assert positions == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]


def test_shards_are_balanced_key_ranges_and_only_hot_key_is_split(spark, tmp_path):
    sharded_df = assign_shards(skewed_df(spark), col("k"), col("bytes"), 12)
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    assert sorted(row.doc_id for row in rows) == list(range(9000))
    assert_contiguous_slots(rows)
    assert [row.k for row in rows] == sorted(row.k for row in rows)
    sizes = [
        sum(row.bytes for row in rows if row.shard == shard) for shard in range(12)
    ]
    assert all(abs(size * 12 / sum(sizes) - 1) <= 0.02 for size in sizes)
    shards_per_key = Counter(key for key, _ in {(row.k, row.shard) for row in rows})
    assert [key for key, count in shards_per_key.items() if count > 1] == [700]

    resharded_df = assign_shards(
        skewed_df(spark).repartition(5), col("k"), col("bytes"), 12
    )
    assert sorted(resharded_df.collect()) == sorted(rows)
    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=4").glob("*.parquet"))
    written_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert written_ids == [row.doc_id for row in rows if row.shard == 4]


def test_oversized_ranges_from_undersampling_are_split_within_four_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(splitters, "SAMPLES_PER_RANGE", 3)
    records_df = spark.range(20_000).selectExpr(
        "id AS key", "0L AS tie", "1L AS weight"
    )
    ranges, passes = compute_range_stats(records_df), 0
    while oversized := {
        index: 100 for index, stats in enumerate(ranges) if stats.weight > 200
    }:
        ranges, passes = split_ranges(records_df, ranges, oversized), passes + 1
        assert passes <= 4
    assert passes > 1 and sum(stats.rows for stats in ranges) == 20_000


def test_edge_case_and_duplicate_rows_get_unique_slots_and_preserve_columns(spark):
    rows = [(None, text) for text in EDGE_CASE_TEXTS] * 2 + [(1, "z")]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string"), "Shard", "range"
    )
    actual = assign_shards(docs_df, col("text"), record_bytes("text"), 24).collect()
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert_contiguous_slots(actual)
    assert {(row.range, row.key) for row in actual} == {("mine", "mine")}
    assert len({(row.text, row.shard) for row in actual}) == 7


def test_null_sizes_default_to_one_and_empty_input_returns_no_rows(spark):
    records_df = skewed_df(spark).filter("doc_id < 8")
    actual = assign_shards(records_df, col("doc_id"), lit(None), 4).collect()
    assert [row[3:] for row in sorted(actual)] == [divmod(n, 2) for n in range(8)]
    assert assign_shards(records_df.limit(0), col("k"), col("bytes"), 4).collect() == []
