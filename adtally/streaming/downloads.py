"""Streaming ingestion of provider downloads into the retention and unified fact tables.

A download may span several micro-batches, and downloads may arrive out of order. These jobs use
the same write logic as the batch loads, so both can write to one warehouse, one at a time.
"""

from __future__ import annotations

from collections.abc import Container
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adtally import schemas
from adtally.concurrency import run_concurrently
from adtally.days import ALL_DAYS, DayRange
from adtally.plans.provider import ATTRIBUTION_REPORT, PendingDownloads
from adtally.plans.retention import restate_retention
from adtally.plans.search import load_search
from adtally.plans.social import load_social
from adtally.plans.unified import restate_unified
from adtally.settings import REPORTING_PERIOD
from adtally.sources.feeds import Feeds
from adtally.storage.warehouse import Warehouse
from adtally.streaming.backfill import backfill
from adtally.streaming.job import StreamJob


class RetentionRestatements(StreamJob):
    """Keeps the retention table's detail rows and subtotals up to date."""

    name = "retention_restatements"
    feed = "retention_reports"

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        restate_retention(batch_df, self.warehouse, self.part_name(batch_id))


class UnifiedRefresh(StreamJob):
    """Updates the attribution and unified fact tables, using stored search and social data."""

    name = "unified_refresh"
    feed = "attribution_reports"

    def __init__(self, warehouse: Warehouse, account_codes: DataFrame) -> None:
        super().__init__(warehouse)
        self.account_codes = account_codes

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        part = self.part_name(batch_id)
        downloads = PendingDownloads(
            ATTRIBUTION_REPORT, batch_df, self.warehouse, part=part
        )
        self.refresh(downloads.store(self.warehouse.attribution_ads))

    def refresh(self, days: Container[date]) -> None:
        """Rebuild the fact table for `days`, e.g. after spend was loaded between two batches."""
        restate_unified(self.warehouse, self.account_codes, days)


def stream_retention_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the retention downloads into a new warehouse and return the stored table."""
    warehouse = Warehouse.scratch(spark)
    backfill(
        RetentionRestatements(warehouse), Feeds(spark, data_dir)["retention_reports"]
    )
    return warehouse.retention.read().select(*schemas.RETENTION)


def stream_unified_refresh(
    spark: SparkSession, data_dir: str, social_days: DayRange = REPORTING_PERIOD
) -> DataFrame:
    """Load spend, stream the attribution downloads and return the unified fact table."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_concurrently(
        spark,
        lambda: load_search(feeds, warehouse),
        lambda: load_social(feeds, warehouse, social_days),
    )
    job = UnifiedRefresh(warehouse, feeds["account_codes"])
    job.refresh(ALL_DAYS)
    backfill(job, feeds["attribution_reports"])
    return warehouse.unified_ads.read()
