"""The provider's cohort retention report, with install subtotals for dashboards."""

from __future__ import annotations

from collections.abc import Container
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from adtally.days import ALL_DAYS, DayRange
from adtally.operators.frames import with_constant_columns
from adtally.operators.subtotals import is_subtotal, subtotals
from adtally.plans.provider import RETENTION_REPORT, Downloads, PendingDownloads
from adtally.schemas import PROVENANCE, RETENTION
from adtally.settings import CLOSING_MONTH, FIRST_CLOSE, REPORTING_PERIOD
from adtally.sources.feeds import Feeds
from adtally.storage.warehouse import Warehouse

DIMENSIONS = ["country", "platform", "media_source"]


def retention_rows(feeds: Feeds, days: DayRange = ALL_DAYS) -> DataFrame:
    """Return the retention report after all restatements, without writing to the warehouse."""
    return Downloads(
        RETENTION_REPORT, feeds["retention_reports"], days
    ).surviving_rows()


def filter_detail_rows(retention: DataFrame) -> DataFrame:
    """Keep the rows where no dimension is `all`. Only these are safe to sum."""
    return retention.filter(~is_subtotal(DIMENSIONS))


def with_subtotal_flag(retention: DataFrame) -> DataFrame:
    """Add the `is_subtotal` column, which separates subtotal and detail rows in the table."""
    return retention.withColumn("is_subtotal", is_subtotal(DIMENSIONS))


def compute_install_subtotals(details: DataFrame) -> DataFrame:
    """Sum daily installs for the seven subtotal groupings of country, platform and media source.

    Rows with a null dimension are excluded from every grouping, so all seven have the same daily
    total. Columns other than the day, dimensions and installs are null.
    """
    subtotals_df = subtotals(
        details.dropna(subset=DIMENSIONS), "stats_day", DIMENSIONS, ["installs"]
    )
    null_columns = {
        name: lit(None).cast(RETENTION[name])
        for name in RETENTION.keys() - subtotals_df.columns
    }
    return subtotals_df.withColumns(null_columns).select(*RETENTION)


def load_retention(
    feeds: Feeds, warehouse: Warehouse, days: DayRange = ALL_DAYS
) -> None:
    """Load the report as delivered, overwriting covered slices and clearing those with no rows."""
    downloads = PendingDownloads(
        RETENTION_REPORT, feeds["retention_reports"], warehouse, days
    )
    downloads.store(warehouse.retention, with_subtotal_flag)


def rebuild_subtotals(warehouse: Warehouse, days: Container[date]) -> None:
    """Recompute the subtotals for `days` from the stored detail rows, which are left unchanged."""
    table = warehouse.retention
    existing_df = table.read(days)
    subtotals_df = compute_install_subtotals(existing_df.filter("NOT is_subtotal"))
    output_df = with_constant_columns(
        with_subtotal_flag(subtotals_df), **dict.fromkeys(PROVENANCE)
    )
    table.replace(existing_df.filter("is_subtotal"), output_df)


def _store_details(downloads: PendingDownloads) -> set[date]:
    def prepare_details(df: DataFrame) -> DataFrame:
        return with_subtotal_flag(filter_detail_rows(df))

    return downloads.store(
        downloads.warehouse.retention, prepare_details, among="NOT is_subtotal"
    )


def restate_retention(
    incoming_df: DataFrame, warehouse: Warehouse, part: str | None = None
) -> set[date]:
    """Apply new downloads to the detail rows, rebuild subtotals and return the affected days."""
    affected_days = _store_details(
        PendingDownloads(RETENTION_REPORT, incoming_df, warehouse, part=part)
    )
    rebuild_subtotals(warehouse, affected_days)
    return affected_days


def refresh_retention(
    feeds: Feeds, warehouse: Warehouse, days: DayRange | None = None
) -> None:
    """Reload the detail rows for both platforms and rebuild their subtotals.

    Defaults to a 30-day lookback window because cohorts keep maturing for that long.
    """
    days = days or DayRange.lookback()
    _store_details(
        PendingDownloads(RETENTION_REPORT, feeds["retention_reports"], warehouse, days)
    )
    rebuild_subtotals(warehouse, days)


def retention_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every download of the retention report and return the stored table."""
    warehouse = Warehouse.scratch(spark)
    load_retention(Feeds(spark, data_dir), warehouse)
    return warehouse.retention.read().select(*RETENTION)


def retention_refresh(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Refresh the retention table and return its detail and subtotal rows."""
    warehouse = Warehouse.scratch(spark)
    refresh_retention(Feeds(spark, data_dir), warehouse, days)
    return warehouse.retention.read().select(*RETENTION)


def retention_subtotals_rebuild(
    spark: SparkSession, data_dir: str, days: DayRange = CLOSING_MONTH
) -> DataFrame:
    """Load the retention table, rebuild its subtotals and return all subtotal rows.

    The provider's data lags by a day, so the rebuild window is `days` shifted back one day.
    """
    warehouse = Warehouse.scratch(spark)
    load_retention(Feeds(spark, data_dir), warehouse)
    rebuild_subtotals(warehouse, days.lagged())
    retention = warehouse.retention.read()
    return retention.filter("is_subtotal").select("stats_day", *DIMENSIONS, "installs")


def retention_lookback(
    spark: SparkSession,
    data_dir: str,
    first_close: datetime = FIRST_CLOSE,
    last_day: date = REPORTING_PERIOD.last,
) -> DataFrame:
    """Load the retention table as of `first_close`, reload its trailing 30 days and return it."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    load_retention(feeds.as_of(first_close), warehouse)
    load_retention(feeds, warehouse, DayRange.lookback(last_day))
    return warehouse.retention.read().select(*RETENTION)
