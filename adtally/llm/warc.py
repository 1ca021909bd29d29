"""Write pages as WARC 1.1 records with deduplicated payloads, and read them back.

Records are formatted in SQL and written by Spark's text writer, which commits each file atomically
but compresses it as a single gzip stream. `warc_index` makes these files seekable.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    lpad,
    md5,
    octet_length,
    struct,
    substring,
    translate,
    when,
)

from adtally.llm.frames import materialize_and_clean_shuffle
from adtally.operators.joins import join_lookup
from adtally.storage.scratch import release_materialized

DEFAULT_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)

# Constants defined by the WARC standard and RFC 4648.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def _base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 to base32, mapping every ten hex digits to eight base32 digits."""
    parts = (
        lpad(conv(substring(sha1, pos, 10), 16, 32), 8, "0") for pos in range(1, 40, 10)
    )
    return translate(concat(*parts), _BASE32_DIGITS, BASE32_ALPHABET)


def payload_digest(payload: Column | str) -> Column:
    """Return the SHA-1 of a payload as uppercase base32, without an algorithm prefix."""
    return _base32(F.sha1(payload))


def _record_hash() -> Column:
    """Hash a capture's content into a deterministic id, so reruns write the same archive."""
    return md5(concat_ws("\n", col("page_id").cast("string"), "digest", "url"))


def _as_uuid(hash_col: str) -> Column:
    groups = (
        ("<urn:uuid:", 1, 8),
        ("-", 9, 4),
        ("-3", 14, 3),
        ("-8", 18, 3),
        ("-", 21, 12),
    )
    parts = (
        concat(lit(prefix), substring(hash_col, pos, size))
        for prefix, pos, size in groups
    )
    return concat(*parts, lit(">"))


def _format_headers(fields: dict[str, Column]) -> Column:
    """Format header lines followed by a blank line, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", *lines, lit("\r\n"))


def _find_revisits(captures_df: DataFrame, min_bytes: int) -> DataFrame:
    """Map each duplicate payload's `record_id` to the `original` with the lowest page id."""
    rank = struct(isnull("page_id").alias("unnamed"), "page_id", "record_id")
    eligible_df = captures_df.filter(octet_length("payload") >= min_bytes)
    digests_df = materialize_and_clean_shuffle(
        eligible_df.select("digest", rank.alias("rank"))
    )
    originals_df = digests_df.groupBy("digest").agg(
        F.min("rank").alias("first"), count("*").alias("n")
    )
    revisits_df = materialize_and_clean_shuffle(
        join_lookup(digests_df, originals_df.filter("n > 1"), ["digest"], "inner")
        .selectExpr("rank.record_id", "first.record_id AS original")
        .filter("record_id != original")
        .distinct()
    )
    release_materialized(digests_df)
    return revisits_df


def _format_record(captured_at: datetime) -> Column:
    is_revisit = isnotnull("original")
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": octet_length("payload"),
    }
    http_header = concat(lit("HTTP/1.1 200 OK\r\n"), _format_headers(http_fields))
    body = when(is_revisit, "").otherwise(col("payload"))
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _as_uuid("record_id"),
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": expr(r"replace(replace(url, '\r', '%0D'), '\n', '%0A')"),
        "WARC-Payload-Digest": concat(lit("sha1:"), _base32(col("digest"))),
        "WARC-Profile": when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": _as_uuid("original"),
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header) + octet_length(body),
    }
    return concat(lit("WARC/1.1\r\n"), _format_headers(warc_fields), http_header, body)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime = DEFAULT_CAPTURE_TIME,
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row to a new directory of gzip files.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the lowest page id is
    written as a response record and the rest as revisit records. Only digests are grouped, so
    heavily duplicated pages do not cause skew problems.

    Null html becomes an empty payload and a null url becomes `about:blank`; line breaks in a url
    are percent-encoded. Null page ids sort last. Duplicate rows produce duplicate records. Payloads
    are never truncated, other columns are ignored, and empty input produces an archive with no
    records.
    """
    captures_df = (
        pages.selectExpr(
            "page_id",
            "coalesce(url, 'about:blank') AS url",
            "coalesce(html, '') AS payload",
        )
        .withColumn("digest", F.sha1("payload"))
        .withColumn("record_id", _record_hash())
    )
    revisits_df = _find_revisits(captures_df, min_revisit_bytes)
    records_df = join_lookup(captures_df, revisits_df, ["record_id"]).select(
        _format_record(captured_at)
    )
    writer = records_df.write.option("zlib.compress.level", "BEST_SPEED")
    writer.text(folder, compression="gzip", lineSep="\r\n\r\n")
    release_materialized(revisits_df)


def restore_pages(records: DataFrame, **content_cols: Column) -> DataFrame:
    """Reconstruct pages from the response and revisit records of `warc_index.read_records`.

    Returns `page_id`, `url`, `record_type`, `refers_to` (a revisit's original page) and
    `content_cols`, which are expressions over `payload` and default to `html`. A revisit inherits
    these columns from its original response, or gets nulls if that response is not in `records`.
    """
    content_cols = content_cols or {"html": col("payload").cast("string")}
    page_id = col("headers")["page-id"].try_cast("bigint").alias("page_id")
    content_struct = struct(
        page_id, *(value.alias(name) for name, value in content_cols.items())
    )
    captures_df = materialize_and_clean_shuffle(
        records.filter(col("record_type").isin("response", "revisit")).select(
            page_id,
            "url",
            "record_type",
            "record_id",
            col("headers")["warc-refers-to"].alias("original"),
            content_struct.alias("shown"),
        )
    )
    responses_df = captures_df.filter("record_type = 'response'")
    originals_df = responses_df.selectExpr(
        "record_id AS original", "shown"
    ).dropDuplicates(["original"])
    revisits_df = captures_df.filter("record_type = 'revisit'").drop("shown")
    return responses_df.unionByName(
        join_lookup(revisits_df, originals_df, ["original"])
    ).select(
        "page_id",
        "url",
        "record_type",
        when(col("record_type") == "revisit", col("shown.page_id")).alias("refers_to"),
        *(col("shown")[name].alias(name) for name in content_cols),
    )
