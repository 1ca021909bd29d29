"""Tests for writing WARC archives, normalizing their compression and reading them back."""

import base64
import gzip
import hashlib
import json
from collections import Counter

import pytest
from pyspark.sql.functions import col

from adtally.llm.warc import payload_digest, restore_pages, write_archives
from adtally.llm.warc_index import normalize_archives, read_index, read_records
from tests.llm.corpus import prose, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def record(record_id: int, block: bytes, warc_type: str = "resource") -> bytes:
    header = (
        f"WARC/1.0\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: <urn:x:{record_id}>\r\n"
        f"X-Note: folded\r\n over lines\r\ncontent-length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


RECORDS = [
    record(0, b"software: test", "warcinfo"),
    record(1, b""),
    record(2, bytes(range(256)) * 9000),
    record(3, record(99, b"a record inside a payload")),
]


def round_trip_pages(spark, tmp_path, pages_df, **options):
    write_archives(pages_df, str(tmp_path / "whole"), **options)
    manifest_df = normalize_archives(
        spark, str(tmp_path / "whole"), str(tmp_path / "seek able")
    )
    assert all(row.error is None for row in manifest_df.collect())
    return restore_pages(
        read_records(read_index(spark, str(tmp_path / "seek able")))
    ).collect()


def run_normalization(spark, tmp_path, content: bytes):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "crawl 1.warc.gz").write_bytes(content)
    return normalize_archives(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    ).first()


@pytest.mark.parametrize("layout", ["one stream", "cut anywhere", "not compressed"])
def test_each_record_is_written_as_gzip_member_at_indexed_offset(
    spark, tmp_path, layout
):
    uncompressed = b"".join(RECORDS)
    content = {
        "one stream": gzip.compress(uncompressed),
        "cut anywhere": gzip.compress(uncompressed[:30])
        + gzip.compress(uncompressed[30:]),
        "not compressed": uncompressed,
    }[layout]
    manifest_row = run_normalization(spark, tmp_path, content)
    assert (manifest_row.records, manifest_row.error) == (4, None)
    archive, sidecar = (
        path.read_bytes() for path in sorted((tmp_path / "out").iterdir())
    )
    entries = [json.loads(line) for line in sidecar.splitlines()]
    assert [
        gzip.decompress(archive[e["offset"] :][: e["length"]]) for e in entries
    ] == RECORDS
    assert gzip.decompress(archive) == uncompressed


def test_filtered_index_reads_one_record_and_normalization_is_idempotent(
    spark, tmp_path
):
    run_normalization(spark, tmp_path, gzip.compress(b"".join(RECORDS)))
    before = {path: path.read_bytes() for path in (tmp_path / "out").iterdir()}
    normalize_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert {path: path.read_bytes() for path in (tmp_path / "out").iterdir()} == before
    index_df = read_index(spark, str(tmp_path / "out")).filter(
        "record_id = '<urn:x:2>'"
    )
    (actual,) = read_records(index_df).collect()
    assert actual.payload == bytes(range(256)) * 9000
    assert actual.headers["x-note"] == "folded over lines"


# These archives are intentionally corrupt.
@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(b"".join(RECORDS[:3]))[:-2000],
        gzip.compress(b"".join(RECORDS[:3])[:-100]),
        gzip.compress(b"".join(RECORDS[:2]) + b"not a record\r\n"),
        b"".join(RECORDS[:2]) + b"WARC/1.0\r\nContent-Length: many\r\n\r\n",
    ],
    ids=["stream cut", "record cut", "stray text", "no length"],
)
def test_reports_corruption_and_preserves_preceding_records(spark, tmp_path, content):
    manifest_row = run_normalization(spark, tmp_path, content)
    assert manifest_row.records == 2 and manifest_row.error


def test_edge_case_pages_round_trip_and_revisits_refer_to_smallest_id(spark, tmp_path):
    long_text = prose(400_000, 1)
    warc_like_text = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00"
    rows = [
        (7, "u7", "same"),
        (3, "u3", "same"),
        (7, "u7", "same"),
        (None, "u", "same"),
    ]
    rows += [
        (5, None, None),
        (4, "a\r\nb: c", ""),
        (8, "u8", long_text),
        (9, "u9", warc_like_text),
    ]
    rows += [(9, "u9", warc_like_text)]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, PAGE_SCHEMA), "payload", "digest", "original"
    )
    assert Counter(map(tuple, round_trip_pages(spark, tmp_path, pages_df))) == {
        (3, "u3", "response", None, "same"): 1,
        (7, "u7", "revisit", 3, "same"): 2,
        (None, "u", "revisit", 3, "same"): 1,
        (4, "a%0D%0Ab: c", "response", None, ""): 1,
        (5, "about:blank", "revisit", 4, ""): 1,
        (8, "u8", "response", None, long_text): 1,
        (9, "u9", "response", None, warc_like_text): 2,
    }
    written = b"".join(
        gzip.decompress(p.read_bytes()) for p in (tmp_path / "whole").glob("*.gz")
    )
    assert written.count(b"same") == 1


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(n, "u", "ab" if n < 2 else "abc") for n in range(4)], PAGE_SCHEMA
    )
    actual = sorted(round_trip_pages(spark, tmp_path, pages_df, min_revisit_bytes=3))
    assert [row.refers_to for row in actual] == [None, None, None, 2]


def test_empty_input_returns_no_records(spark, tmp_path):
    assert (
        round_trip_pages(spark, tmp_path, spark.createDataFrame([], PAGE_SCHEMA)) == []
    )


def test_payload_digest_is_base32_sha1(spark):
    texts_df = spark.range(300).select(col("id").cast("string").alias("text"))
    for text, digest in texts_df.select("text", payload_digest("text")).collect():
        assert digest == base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
