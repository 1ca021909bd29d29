"""Load logic shared by the attribution provider's two reports.

Each download covers one platform and a date range, and days are refetched as their metrics
mature. A download restates its entire range: it overwrites earlier data for that platform and
those days, including days for which it has no rows. A slice is one (platform, day) pair.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat_ws, explode, expr, isnull, when

from adtally import schemas
from adtally.concurrency import run_concurrently
from adtally.days import ALL_DAYS, DayRange
from adtally.functions.codes import platform_code
from adtally.functions.parsing import has_malformed_number, normalize_day, cast_field
from adtally.operators.deliveries import merge_deliveries
from adtally.operators.frames import (
    with_constant_columns,
    union_by_name,
    with_column_evaluated_once,
)
from adtally.operators.joins import join_lookup
from adtally.operators.verdicts import OK, filter_accepted
from adtally.storage.scratch import materialize, release_materialized
from adtally.storage.table import Table, collect_distinct_days
from adtally.storage.warehouse import Warehouse

SLICE_KEYS = ["platform", "stats_day"]

PostProcessor = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ProviderReport:
    """A provider report definition: its feed, schema and handling of empty downloads."""

    feed: str
    fields: schemas.Schema
    platform_type: str
    empty_download_clears: bool

    def judge(self, raw_df: DataFrame) -> DataFrame:
        """Validate raw report rows, adding `stats_day` and `verdict`."""
        # Only check for blank rows when the day is null, so that filtering on validity does not
        # need to scan the string columns.
        is_blank = concat_ws("", "install_time", *self.fields) == ""
        has_bad_number = has_malformed_number(
            (col(name), dtype) for name, dtype in self.fields.items()
        )
        is_malformed = col("install_time").startswith(schemas.MALFORMED_PREFIX)
        null_day_verdict = (
            when(is_blank, "empty")
            .when(is_malformed, "bad_layout")
            .otherwise("bad_day")
        )
        verdict = (
            when(isnull("stats_day"), null_day_verdict)
            .when(has_bad_number, "bad_number")
            .when(expr("stats_day NOT BETWEEN from_day AND to_day"), "out_of_range")
            .otherwise(OK)
        )
        dated_df = with_column_evaluated_once(
            raw_df, "stats_day", normalize_day(col("install_time"))
        )
        return dated_df.withColumn("verdict", verdict)

    def conform(self, validated_df: DataFrame) -> DataFrame:
        """Cast accepted rows to the report schema, keeping the download metadata columns."""
        return filter_accepted(validated_df).select(
            "stats_day",
            *(
                cast_field(col(name), dtype).alias(name)
                for name, dtype in self.fields.items()
            ),
            *schemas.DOWNLOAD,
        )

    def with_code(self, df: DataFrame) -> DataFrame:
        """Replace the requested platform with its stored platform code."""
        code = platform_code(col("platform"))
        return df.withColumn("platform", code.cast(self.platform_type))

    def as_stored(self, conformed_df: DataFrame) -> DataFrame:
        """Convert conformed rows to the target table's schema."""
        return self.with_code(conformed_df).select(
            "stats_day", *self.fields, "platform"
        )


# The ad report is empty while the provider is still processing a day, which must not delete
# stored installs. An empty retention report does mean that there are no cohorts.
ATTRIBUTION_REPORT = ProviderReport(
    "attribution_reports",
    schemas.ATTRIBUTION_FIELDS,
    "int",
    empty_download_clears=False,
)
RETENTION_REPORT = ProviderReport(
    "retention_reports", schemas.RETENTION_FIELDS, "string", empty_download_clears=True
)


def explode_covered_days(df: DataFrame, days: DayRange = ALL_DAYS) -> DataFrame:
    """Return one row per distinct download and `stats_day` that it covers within `days`."""
    downloads = df.select(*schemas.DOWNLOAD).distinct()
    return downloads.withColumn(
        "stats_day", explode(days.shared_with("from_day", "to_day"))
    )


def get_latest_fetch_per_slice(fetches: DataFrame) -> DataFrame:
    """Return the latest `fetched_at` for each platform and day."""
    return materialize(
        fetches.groupBy(*SLICE_KEYS).agg(F.max("fetched_at").alias("fetched_at"))
    )


def filter_to_latest_fetch(df: DataFrame, latest_fetches: DataFrame) -> DataFrame:
    """Keep only the rows from each slice's latest fetch.

    `latest_fetches` has one row per platform and day regardless of report size, so it is normally
    broadcast and the report itself is not shuffled.
    """
    return join_lookup(df, latest_fetches, [*SLICE_KEYS, "fetched_at"], "left_semi")


class Downloads:
    """The downloads of one report that overlap a date range."""

    def __init__(
        self, report: ProviderReport, feed: DataFrame, days: DayRange = ALL_DAYS
    ) -> None:
        self.report = report
        self.days = days
        self.raw = feed.filter(days.overlaps("from_day", "to_day"))
        self.judged = report.judge(self.raw)

    @property
    def restating(self) -> DataFrame:
        """Rows from the downloads that supersede earlier ones."""
        return (
            self.raw
            if self.report.empty_download_clears
            else filter_accepted(self.judged)
        )

    @cached_property
    def newest(self) -> DataFrame:
        """The latest fetch timestamp for each restated slice in the date range."""
        return get_latest_fetch_per_slice(
            explode_covered_days(self.restating, self.days)
        )

    def surviving_rows(self) -> DataFrame:
        """Return the accepted rows in the range that are not superseded, keeping duplicates."""
        return self.report.as_stored(
            filter_to_latest_fetch(self.report.conform(self.judged), self.newest)
        )


class PendingDownloads(Downloads):
    """Downloads to be written to a warehouse, from a batch load or as one `part` of a stream.

    The warehouse keeps a single log of applied fetches, and stored rows carry their download
    metadata. The resulting table is therefore independent of load order and batching.
    """

    def __init__(
        self,
        report: ProviderReport,
        feed: DataFrame,
        warehouse: Warehouse,
        days: DayRange = ALL_DAYS,
        part: str | None = None,
    ) -> None:
        super().__init__(report, feed, days)
        self.warehouse = warehouse
        self.part = part
        self.record = warehouse.applied_fetches(report.feed)

    @cached_property
    def delivered(self) -> DataFrame:
        """One row per download with a `restates` flag, computed in a single scan of the feed."""
        if self.report.empty_download_clears:
            flagged_df = with_constant_columns(self.raw, restates=True)
        else:
            flagged_df = self.judged.withColumn("restates", col("verdict") == OK)
        by_download = flagged_df.groupBy(*schemas.DOWNLOAD)
        return materialize(by_download.agg(bool_or("restates").alias("restates")))

    @property
    def restating(self) -> DataFrame:
        """The downloads that supersede earlier ones."""
        return self.delivered.filter("restates")

    @cached_property
    def newest(self) -> DataFrame:
        """The slices whose latest fetch is no older than the last one applied (`applied_at`)."""
        applied_fetches = self.record.read().selectExpr(
            *SLICE_KEYS, "fetched_at AS applied_at"
        )
        by_slice = union_by_name(
            [explode_covered_days(self.restating, self.days), applied_fetches]
        ).groupBy(*SLICE_KEYS)
        max_timestamps = by_slice.agg(
            *(F.max(name).alias(name) for name in ("fetched_at", "applied_at"))
        )
        return materialize(
            max_timestamps.filter("fetched_at >= coalesce(applied_at, fetched_at)")
        )

    def store(
        self,
        table: Table,
        post_process: PostProcessor = lambda df: df,
        among: str = "true",
    ) -> set[date]:
        """Quarantine rejected rows, rewrite the restated slices and return the affected days.

        Only partitions matching the `among` predicate are overwritten. `post_process` is applied
        to their rows before writing.
        """
        downloads = self.delivered
        unapplied_fetches = self.newest.filter("fetched_at IS DISTINCT FROM applied_at")
        affected_days, _, _ = run_concurrently(
            self.warehouse.spark,
            lambda: self._restate(table, post_process, among),
            lambda: self.warehouse.set_aside(
                self.report.feed, self.judged, self.part, downloads
            ),
            lambda: self.record.overwrite_partitions(
                with_constant_columns(unapplied_fetches, entry=uuid4().hex)
            ),
        )
        release_materialized(self.newest, downloads)
        return affected_days

    def _winning_rows(self) -> DataFrame:
        """Return the accepted rows of each slice's latest fetch, without parsing other fetches."""
        fetch_keys = ["platform", "fetched_at"]
        candidate_df = join_lookup(
            self.raw, self.newest.select(*fetch_keys), fetch_keys, "left_semi"
        )
        return filter_to_latest_fetch(
            self.report.conform(self.report.judge(candidate_df)), self.newest
        )

    def _restate(
        self, table: Table, post_process: PostProcessor, among: str
    ) -> set[date]:
        """Rewrite the restated slices and return the affected days.

        Preserves rows from other platforms that share the same code, and from other downloads
        with the same fetch timestamp.
        """
        affected_days = collect_distinct_days(self.newest)
        encoded_slices = self.report.with_code(self.newest)
        existing_df = join_lookup(
            table.read_for_change(affected_days).filter(among),
            encoded_slices,
            SLICE_KEYS,
            "left_semi",
        )
        downloaded_df = existing_df.dropna(subset="fetched_at")
        decoded_df = downloaded_df.withColumn("platform", col("requested_platform"))
        retained_df = (
            join_lookup(
                decoded_df,
                self.newest.selectExpr(*SLICE_KEYS, "fetched_at AS newest"),
                SLICE_KEYS,
            )
            .filter("newest IS NULL OR fetched_at >= newest")
            .select("stats_day", *self.report.fields, *schemas.DOWNLOAD, "part")
        )
        incoming_df = self._winning_rows()
        merged_df = merge_deliveries(
            retained_df, incoming_df, self.restating, list(schemas.DOWNLOAD), self.part
        )
        output_df = self.report.with_code(
            merged_df.withColumn("requested_platform", col("platform"))
        )
        table.rewrite(existing_df, post_process(output_df))
        return affected_days
