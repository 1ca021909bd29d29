"""Warehouse table definitions and their partitioning."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    date_from_unix_date,
    greatest,
    left,
    lit,
    trunc,
    try_to_date,
)

from adtally import schemas
from adtally.functions.calendar import utc_day
from adtally.operators.deliveries import merge_deliveries
from adtally.operators.verdicts import filter_rejected
from adtally.storage import folders
from adtally.storage.scratch import scratch_path
from adtally.storage.table import Table, collect_distinct_days


def _delivery_month(feed: str) -> Column:
    """Return the delivery month. Search files use their folder date, as they can be refetched."""
    folder_day = try_to_date(left("path", lit(8)), "yyyyMMdd")
    day = folder_day if feed == "search_report_lines" else utc_day("fetched_at")
    return trunc(greatest(day, date_from_unix_date(lit(0))), "month")


@dataclass(frozen=True)
class Warehouse:
    """A root folder of tables stored as plain Parquet, readable by any tool."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared folder that lasts until the application exits."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def table(self, name: str, schema: schemas.Schema, *partition_by: str) -> Table:
        """Return a handle to a table in this warehouse, whether or not it exists yet."""
        return Table(self.spark, f"{self.root}/{name}", schema, partition_by)

    @property
    def attribution_ads(self) -> Table:
        """The attribution provider's installs, in-app events and revenue per ad."""
        schema = {**schemas.ATTRIBUTION_ADS, **schemas.PROVENANCE}
        return self.table("attribution_ads", schema, "stats_day", "platform")

    @property
    def retention(self) -> Table:
        """The attribution provider's retention cohorts and their subtotals.

        Subtotals are partitioned separately, so replacing them never rewrites detail rows.
        """
        schema = {**schemas.RETENTION, **schemas.PROVENANCE, "is_subtotal": "boolean"}
        return self.table("retention", schema, "stats_day", "platform", "is_subtotal")

    @property
    def search_lines(self) -> Table:
        """Parseable search report lines, retained so that any day can be recomputed."""
        return self.table("search_lines", schemas.SEARCH_LINES, "stats_day", "folder")

    @property
    def search_campaigns(self) -> Table:
        """Search delivery and cost per campaign, with corrected platform and conversions."""
        return self.table("search_campaigns", schemas.SEARCH_CAMPAIGNS, "stats_day")

    @property
    def search_conversions(self) -> Table:
        """Search conversions per campaign and conversion name."""
        return self.table("search_conversions", schemas.SEARCH_CONVERSIONS, "stats_day")

    @property
    def social_ads(self) -> Table:
        """Social delivery and spend per ad and country; `seq` identifies the source record."""
        return self.table(
            "social_ads", {**schemas.SOCIAL_ADS, "seq": "bigint"}, "stats_day"
        )

    @property
    def story_responses(self) -> Table:
        """Valid story network responses, retained so that any day can be recomputed."""
        schema = {**schemas.FEEDS["story_responses"], "verdict": "string"}
        return self.table("story_responses", schema, "start_day")

    @property
    def story_campaigns(self) -> Table:
        """Story delivery, spend and unit costs per campaign."""
        return self.table("story_campaigns", schemas.STORY_CAMPAIGNS, "day")

    @property
    def unified_ads(self) -> Table:
        """Search and social spend combined with attributed installs."""
        return self.table("unified_ads", schemas.UNIFIED_ADS, "stats_day")

    @property
    def unified_adsets(self) -> Table:
        """Like `unified_ads`, but with social ads aggregated per ad set."""
        return self.table("unified_adsets", schemas.UNIFIED_ADSETS, "stats_day")

    @property
    def entity_directory(self) -> Table:
        """The current name and parent of every account, campaign, ad set and ad."""
        return self.table(
            "entity_directory", schemas.ENTITY_DIRECTORY, "network", "level"
        )

    def current_installs(self, level: str) -> Table:
        """Like `install_rollup`, but excluding IDs that no longer appear in the report."""
        return replace(
            self.install_rollup(level), path=f"{self.root}/current_installs_by_{level}"
        )

    def install_rollup(self, level: str) -> Table:
        """Return the table of daily attributed installs per `ad` or per `campaign`."""
        schema = {
            "stats_day": "date",
            f"{level}_id": "string",
            **schemas.INSTALL_TOTALS,
        }
        return self.table(f"installs_by_{level}", schema, "stats_day")

    def applied_fetches(self, feed: str) -> Table:
        """Return the log of applied fetches for a provider report; each load adds an `entry`."""
        return self.table(
            f"fetches/{feed}", {**schemas.SLICE_FETCH, "entry": "string"}, "entry"
        )

    def quarantine(self, feed: str) -> Table:
        """Return the table of a feed's raw rejected rows and their `verdict`, by delivery `month`."""
        schema = {
            **schemas.FEEDS[feed],
            **schemas.texts("verdict", "part"),
            "month": "date",
        }
        return self.table(f"quarantine/{feed}", schema, "month")

    def set_aside(
        self,
        feed: str,
        validated_df: DataFrame,
        part: str | None = None,
        deliveries_df: DataFrame | None = None,
    ) -> None:
        """Quarantine rejected rows, replacing those previously stored for the same deliveries.

        A row is stored once no matter how often it is loaded, and is removed when its delivery is
        corrected. See `merge_deliveries` for `part`. If the deliveries in `validated_df` are
        already known, pass them as `deliveries_df` to avoid rescanning the feed.
        """
        table = self.quarantine(feed)
        with_month_df = validated_df.withColumn("month", _delivery_month(feed))
        delivery_months_df = (deliveries_df or validated_df).withColumn(
            "month", _delivery_month(feed)
        )
        months = (
            collect_distinct_days(delivery_months_df, "month")
            if folders.exists(self.spark, table.path)
            else ()
        )
        existing_df = table.read_for_change(months)
        keys = schemas.DELIVERY_KEYS[feed]
        table.rewrite(
            existing_df,
            merge_deliveries(
                existing_df,
                filter_rejected(with_month_df),
                delivery_months_df,
                keys,
                part,
            ),
        )
