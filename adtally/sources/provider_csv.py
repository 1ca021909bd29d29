"""Reader for the attribution provider's CSV downloads.

The path encodes the request: `platform=ios/from_day=2024-03-01/to_day=2024-03-10/fetched_at=<ISO
timestamp>/<file>`. Fields are mapped by position, so a file is accepted only if its header exactly
matches the provider's expected header.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_size,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    expr,
    get,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    struct,
    when,
)

from adtally import schemas
from adtally.functions.parsing import split_csv_line, undouble_quotes
from adtally.operators.frames import union_by_name, with_column_evaluated_once
from adtally.operators.joins import join_lookup
from adtally.operators.ordered import with_running_totals
from adtally.operators.sizing import repartition_by_keys, estimate_num_partitions
from adtally.sources.text import LINE_ORDER, read_lines
from adtally.storage.scratch import materialize

# Maps each stored field name to the provider's CSV column header.
CSV_HEADERS = {
    "install_time": "Install Time",
    "media_source": "Media Source",
    "partner": "Partner",
    "campaign_name": "Campaign",
    "campaign_id": "Campaign ID",
    "adset_name": "Adset",
    "adset_id": "Adset ID",
    "ad_name": "Ad",
    "ad_id": "Ad ID",
    "channel": "Channel",
    "country": "GEO",
    "installs": "Installs",
    "retention_day_1": "Retention Day 1",
    "retention_day_7": "Retention Day 7",
    "retention_day_14": "Retention Day 14",
    "retention_day_30": "Retention Day 30",
    "linkd_conn_uniq_user": "Unique Users - af_custom_event_linkd_connect",
    "linkd_conn_event_counter": "Event Counter - af_custom_event_linkd_connect",
    "complete_reg_uniq_user": "Unique Users - af_complete_registration",
    "complete_reg_event_counter": "Event Counter - af_complete_registration",
    "purchase_uniq_user": "Unique Users - af_purchase",
    "purchase_event_counter": "Event Counter - af_purchase",
    "revenue": "Revenue",
}

# A chunk (the `stretch` column) holds at most this many consecutive lines of one file split.
_CHUNK_LINES = 16_384
_CHUNK_KEYS = ["file", "split_start", "stretch"]


def get_report_fields(feed: str) -> list[str]:
    """Return a provider feed's CSV field names, in order."""
    return [name for name in schemas.FEEDS[feed] if name not in schemas.DOWNLOAD]


@dataclass(frozen=True)
class ReportFiles:
    """Parsed `rows` in the feed's schema, and the rejected files (`refused`) with their `reason`."""

    rows: DataFrame
    refused: DataFrame


def _strip_carriage_return(column_name: str) -> Column:
    return regexp_replace(column_name, r"\r\z", "")


def _inspect_files(lines: DataFrame, expected_header: list[str]) -> DataFrame:
    """Return each file's ID, download, header, size, odd-quote line count and any rejection reason."""
    files = (
        lines.filter(col("line").rlike(r"\S"))
        .groupBy("path", *schemas.DOWNLOAD)
        .agg(
            min_by("line", struct(*LINE_ORDER)).alias("header"),
            F.sum("odd").alias("odd_lines"),
            # `collect_set` enables hash aggregation. Without it, `min_by` on strings sorts every line.
            array_contains(collect_set("odd"), 1).alias("spans_lines"),
            count("*").alias("lines"),
            F.sum(octet_length("line")).alias("bytes"),
        )
        .withColumns(
            {
                "header": _strip_carriage_return("header"),
                "file": monotonically_increasing_id(),
            }
        )
    )
    has_bad_header = ~split_csv_line(col("header")).eqNullSafe(lit(expected_header))
    reason = when(has_bad_header, "bad_header").when(
        col("odd_lines") % 2 == 1, "unclosed_quote"
    )
    return files.withColumn("reason", reason)


def _count_odd_quote_lines(lines: DataFrame, num_partitions: int | None) -> DataFrame:
    """Add `running_odd`, each file's inclusive running count of lines with an odd number of quotes.

    Lines are counted within each chunk, so only the chunk totals are accumulated across the file.
    """
    window = Window.partitionBy(*_CHUNK_KEYS).orderBy("place_in_split")
    running_count = F.sum("odd").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    chunked = lines.withColumn("stretch", expr(f"place_in_split DIV {_CHUNK_LINES}"))
    counted = materialize(
        repartition_by_keys(chunked, num_partitions, *_CHUNK_KEYS).withColumn(
            "within", running_count
        )
    )
    chunk_totals = counted.groupBy(*_CHUNK_KEYS).agg(F.sum("odd").alias("odd"))
    running_totals = with_running_totals(
        chunk_totals, ["file"], _CHUNK_KEYS[1:], ["odd"]
    )
    offsets = materialize(
        running_totals.selectExpr(*_CHUNK_KEYS, "running_odd - odd AS earlier")
    )
    with_offsets = join_lookup(counted, offsets, _CHUNK_KEYS)
    return with_offsets.selectExpr(*lines.columns, "earlier + within AS running_odd")


def _merge_multiline_records(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Merge each multiline record, from one odd-quote line through the next, into a single `line`.

    Lines are shuffled with only their file ID, as the path and header are several times their size.
    """
    num_partitions = estimate_num_partitions(
        lines.sparkSession, *files.agg(F.sum("lines"), F.sum("bytes")).first()
    )
    counted = _count_odd_quote_lines(
        lines.select("file", *LINE_ORDER, "odd", "line"), num_partitions
    )
    is_multiline = expr("odd = 1 OR running_odd % 2 = 1")
    sorted_lines = sort_array(collect_list(struct(*LINE_ORDER, "line")))["line"]
    fragments = counted.filter(is_multiline).withColumn(
        "pair", expr("(running_odd + 1) DIV 2")
    )
    merged = (
        repartition_by_keys(fragments, num_partitions, "file", "pair")
        .groupBy("file", "pair")
        .agg(array_join(sorted_lines, "\n").alias("line"))
    )
    records = union_by_name([counted.filter(~is_multiline), merged]).select(
        "file", "line"
    )
    return join_lookup(
        records, files.select("file", "header", *schemas.DOWNLOAD), ["file"]
    )


def _split_records(records: DataFrame, fields: list[str]) -> DataFrame:
    """Parse each `line` into columns, marking it malformed unless it splits into exactly `fields`."""
    data = records.withColumn("line", _strip_carriage_return("line"))
    data = data.filter(col("line").rlike(r"\S") & (col("line") != col("header")))
    is_well_formed = array_size("values") == len(fields)
    columns = {
        name: when(
            is_well_formed, nullif(undouble_quotes(get("values", index)), lit(""))
        )
        for index, name in enumerate(fields)
    }
    columns[fields[0]] = columns[fields[0]].otherwise(
        concat(lit(schemas.MALFORMED_PREFIX), "line")
    )
    return with_column_evaluated_once(
        data, "values", split_csv_line(col("line"))
    ).withColumns(columns)


def read_report_csv(spark: SparkSession, folder: str, feed: str) -> ReportFiles:
    """Read a folder as the `attribution_reports` or `retention_reports` feed.

    A file with an unexpected header or an unclosed quote is rejected entirely. A file with only a
    header and blank lines is an empty download and yields one row with null report fields. A record
    with invalid quoting or the wrong number of fields yields a row that the load quarantines.

    Large files are split across tasks. Only files with multiline quoted values are shuffled.
    """
    fields = get_report_fields(feed)
    quote_count = octet_length("line") - octet_length(replace("line", lit('"')))
    lines = read_lines(spark, folder, schemas.DOWNLOAD, "\n").withColumn(
        "odd", quote_count % 2
    )
    files = materialize(_inspect_files(lines, [CSV_HEADERS[name] for name in fields]))
    valid_files = files.filter(isnull("reason"))
    file_metadata = valid_files.select(
        "path", "file", "header", "spans_lines", *schemas.DOWNLOAD
    )
    lines = join_lookup(lines.drop(*schemas.DOWNLOAD), file_metadata, ["path"], "inner")
    records = [lines.filter("NOT spans_lines")]
    multiline_files = valid_files.filter("spans_lines")
    if not multiline_files.isEmpty():
        records.append(
            _merge_multiline_records(lines.filter("spans_lines"), multiline_files)
        )
    empty_downloads = valid_files.filter("lines = 1").select(*schemas.DOWNLOAD)
    parsed = union_by_name(
        [_split_records(union_by_name(records), fields), empty_downloads]
    )
    rejected_files = files.dropna(subset="reason").select(
        "path", "header", "reason", *schemas.DOWNLOAD
    )
    return ReportFiles(parsed.select(*schemas.FEEDS[feed]), rejected_files)
