"""Reader and parser for the search network's CSV reports.

Files are stored at `<yyyyMMdd>/mcc_<manager>/<account>.csv` (campaigns) and
`<yyyyMMdd>/mcc_fix_<manager>/<account>.csv` (conversions by name). Each has a title line, a
header line, data lines and a totals line. Parsing is line by line, so a large file can be
split across tasks and a truncated file still yields its complete lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, get, isnull, when

from adtally import schemas
from adtally.functions.parsing import (
    CONVERSIONS_TYPE,
    has_malformed_number,
    normalize_day,
    split_csv_line,
    cast_field,
    undouble_quotes,
)
from adtally.operators.frames import with_column_evaluated_once
from adtally.operators.joins import join_lookup
from adtally.operators.verdicts import filter_accepted, with_verdict
from adtally.sources.text import read_lines
from adtally.storage.scratch import materialize

_REPORT_PATH = r"\A\d{8}/mcc_(fix_)?[\d-]+/[\d-]+\.csv\z"
_HEADER_LINE_NO = 2
_TOTALS_PREFIX = "Total,"


@dataclass(frozen=True)
class ReportLayout:
    """The ordered fields of one report type. The first field is always the day."""

    kind: str
    fields: schemas.Schema

    def applies(self) -> Column:
        """Return true for lines of this report type."""
        return col("kind") == self.kind

    def fits(self) -> Column:
        """Return true if a parsed line has the expected number of fields."""
        return array_size("fields").eqNullSafe(len(self.fields))

    def text(self, name: str) -> Column:
        """Return the raw string value of a field in a parsed line."""
        return get("fields", list(self.fields).index(name))

    def has_bad_number(self) -> Column:
        """Return true if any numeric field is malformed."""
        return has_malformed_number(
            (self.text(name), dtype) for name, dtype in self.fields.items()
        )

    def conform(self, validated: DataFrame, *extra_columns: str) -> DataFrame:
        """Return the valid lines of this report type as typed columns, plus `extra_columns`."""
        columns = [
            cast_field(undouble_quotes(self.text(name)), dtype).alias(name)
            for name, dtype in self.fields.items()
            if name != "stats_day"
        ]
        return (
            filter_accepted(validated)
            .filter(self.applies())
            .select("stats_day", *columns, *extra_columns)
        )


CAMPAIGN_LAYOUT = ReportLayout(
    "campaign",
    {
        "stats_day": "date",
        **schemas.SEARCH_CAMPAIGN_FIELDS,
        **schemas.counts("budget", "impressions", "clicks", "cost_micros"),
    },
)
CONVERSION_LAYOUT = ReportLayout(
    "conversion",
    {
        "stats_day": "date",
        **schemas.SEARCH_CAMPAIGN_FIELDS,
        "conversions": CONVERSIONS_TYPE,
        "conversion_name": "string",
    },
)


def read_report_tree(
    spark: SparkSession, root: str, day_folders: str = "*"
) -> DataFrame:
    """Read the files under `root` as the `search_report_lines` feed.

    `day_folders` is a glob such as `202403*`. `fetched_at` is the file's modification time. Line
    numbers are derived from per-split line counts to avoid shuffling the lines.
    """
    lines = materialize(read_lines(spark, f"{root}/{day_folders}/mcc_*/*.csv"))
    running_count = F.sum(count("*")).over(
        Window.partitionBy("path").orderBy("split_start")
    )
    splits = lines.groupBy("path", "split_start")
    offsets = materialize(
        splits.agg((running_count - F.max("place_in_split")).alias("shift"))
    )
    return join_lookup(lines, offsets, ["path", "split_start"]).selectExpr(
        "substring_index(path, '/', -3) AS path",
        "int(place_in_split + shift) AS line_no",
        "line",
        "modified_at AS fetched_at",
    )


def parse_report_paths(lines: DataFrame) -> DataFrame:
    """Filter to lines of report files and extract `kind`, `mcc` and `account_id` from the path."""
    return lines.filter(col("path").rlike(_REPORT_PATH)).selectExpr(
        "*",
        f"if(contains(path, '_fix_'), '{CONVERSION_LAYOUT.kind}', '{CAMPAIGN_LAYOUT.kind}') AS kind",
        "substring_index(substring_index(path, '/', 2), '_', -1) AS mcc",
        "substring_index(substring_index(path, '/', -1), '.', 1) AS account_id",
    )


def is_totals_line() -> Column:
    """Return true for a totals line anywhere after the header."""
    return (col("line_no") > _HEADER_LINE_NO) & col("line").startswith(_TOTALS_PREFIX)


def is_data_line() -> Column:
    """Return true for every line except the title, header and totals."""
    return (col("line_no") > _HEADER_LINE_NO) & ~col("line").startswith(_TOTALS_PREFIX)


def judge_lines(located: DataFrame) -> DataFrame:
    """Parse and validate data lines from `parse_report_paths`, adding `fields`, `stats_day` and `verdict`."""
    parsed = with_column_evaluated_once(located, "fields", split_csv_line(col("line")))
    with_day = with_column_evaluated_once(
        parsed, "stats_day", normalize_day(get("fields", 0))
    )
    is_campaign = CAMPAIGN_LAYOUT.applies()
    return with_verdict(
        with_day,
        bad_layout=~when(is_campaign, CAMPAIGN_LAYOUT.fits()).otherwise(
            CONVERSION_LAYOUT.fits()
        ),
        bad_day=isnull("stats_day"),
        bad_number=when(is_campaign, CAMPAIGN_LAYOUT.has_bad_number()).otherwise(
            CONVERSION_LAYOUT.has_bad_number()
        ),
    )
