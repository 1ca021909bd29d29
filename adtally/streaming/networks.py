"""Streaming versions of the search and social loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally import schemas
from adtally.days import DayRange
from adtally.plans.search import append_search_lines, extract_manager_accounts
from adtally.plans.social import load_social
from adtally.settings import REPORTING_PERIOD
from adtally.sources.feeds import Feeds
from adtally.storage.warehouse import Warehouse
from adtally.streaming.backfill import backfill
from adtally.streaming.job import StreamJob


class SocialUpserts(StreamJob):
    """Upserts insight records, keeping the highest `seq` per key regardless of arrival order."""

    name = "social_upserts"
    feed = "social_insights"

    def __init__(self, warehouse: Warehouse, lookups: Feeds, days: DayRange) -> None:
        super().__init__(warehouse)
        self.lookups = lookups
        self.days = days

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        feeds = self.lookups.using(social_insights=batch_df)
        load_social(feeds, self.warehouse, self.days)


class SearchFiles(StreamJob):
    """Loads search report lines as they arrive, in any order.

    A day's files arrive separately, and a conversion file corrects campaigns from other files.
    Parseable lines are therefore retained, and any day with new lines is recomputed from them.
    """

    name = "search_files"
    feed = "search_report_lines"

    def __init__(
        self, warehouse: Warehouse, lookups: Feeds, managers: DataFrame
    ) -> None:
        super().__init__(warehouse)
        self.lookups = lookups
        self.managers = managers

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        append_search_lines(batch_df, self.managers, self.lookups, self.warehouse)


def stream_social_upsert(
    spark: SparkSession, data_dir: str, days: DayRange = REPORTING_PERIOD
) -> DataFrame:
    """Stream the social insights into a new warehouse and return the stored table."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    backfill(SocialUpserts(warehouse, feeds, days), feeds["social_insights"])
    return warehouse.social_ads.read().select(*schemas.SOCIAL_ADS)


def stream_search_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the search reports into a new warehouse and return the stored campaign table."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    lines_df = feeds["search_report_lines"]
    backfill(
        SearchFiles(warehouse, feeds, extract_manager_accounts(lines_df)), lines_df
    )
    return warehouse.search_campaigns.read()
