"""The attribution provider's ad report, and the daily install totals derived from it."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.concurrency import run_concurrently
from adtally.days import ALL_DAYS, DayRange
from adtally.operators.frames import union_by_name
from adtally.plans.provider import ATTRIBUTION_REPORT, Downloads, PendingDownloads
from adtally.schemas import ATTRIBUTION_ADS, INSTALL_TOTALS
from adtally.settings import FIRST_CLOSE
from adtally.sources.feeds import Feeds
from adtally.storage.warehouse import Warehouse

ROLLUP_LEVELS = ("ad", "campaign")


def attribution_rows(feeds: Feeds, days: DayRange = ALL_DAYS) -> DataFrame:
    """Return the ad report with all restatements applied, without writing to the warehouse."""
    return Downloads(
        ATTRIBUTION_REPORT, feeds["attribution_reports"], days
    ).surviving_rows()


def aggregate_installs(attribution: DataFrame, level: str) -> DataFrame:
    """Sum installs and day-1 retained users per day and `ad`, `adset` or `campaign`.

    Totals span platforms, media sources and channels, and are null if all their inputs are null.
    """
    return attribution.groupBy("stats_day", f"{level}_id").agg(
        F.sum("installs").alias("af_install"), F.sum("retention_day_1").alias("af_day1")
    )


def load_attribution(
    feeds: Feeds, warehouse: Warehouse, days: DayRange = ALL_DAYS
) -> set[date]:
    """Overwrite the slices in `days` restated by ad report downloads and return their dates."""
    downloads = PendingDownloads(
        ATTRIBUTION_REPORT, feeds["attribution_reports"], warehouse, days
    )
    return downloads.store(warehouse.attribution_ads)


def merge_install_rollups(warehouse: Warehouse, days: DayRange = ALL_DAYS) -> None:
    """Recompute install totals for `days` from the stored report and upsert them into the rollups.

    An ad or campaign that no longer appears in the report keeps its last stored totals.
    """
    attribution = warehouse.attribution_ads.read(days)

    def upsert_rollup(level: str) -> None:
        totals = aggregate_installs(attribution, level)
        warehouse.install_rollup(level).upsert(totals, ["stats_day", f"{level}_id"])

    run_concurrently(
        warehouse.spark, *(partial(upsert_rollup, level) for level in ROLLUP_LEVELS)
    )


def read_install_rollups(warehouse: Warehouse) -> DataFrame:
    """Return the union of both stored rollups, distinguished by a `level` column."""
    return union_by_name(
        warehouse.install_rollup(level)
        .read()
        .selectExpr(
            f"'{level}' AS level",
            "stats_day",
            f"{level}_id AS entity_id",
            *INSTALL_TOTALS,
        )
        for level in ROLLUP_LEVELS
    )


def attribution_ads_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every download of the ad report and return the stored table."""
    warehouse = Warehouse.scratch(spark)
    load_attribution(Feeds(spark, data_dir), warehouse)
    return warehouse.attribution_ads.read().select(*ATTRIBUTION_ADS)


def install_rollups_upsert(
    spark: SparkSession, data_dir: str, initial_cutoff: datetime = FIRST_CLOSE
) -> DataFrame:
    """Build the install rollups as of `initial_cutoff`, upsert current totals and return them."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for snapshot in (feeds.as_of(initial_cutoff), feeds):
        load_attribution(snapshot, warehouse)
        merge_install_rollups(warehouse)
    return read_install_rollups(warehouse)
