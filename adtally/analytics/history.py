"""Story campaign history, reconstructed from daily listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lag, lead, struct

from adtally.plans.story import get_requested_responses
from adtally.sources.feeds import Feeds
from adtally.sources.story_responses import extract_listed_campaigns

TRACKED_COLUMNS = ("name", "status", "objective")


def build_campaign_history(listings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each campaign's tracked columns from its daily listings.

    `valid_to` is the first day of the next version. A gap in the listings does not close a version.
    """
    campaign_window = Window.partitionBy("campaign_id").orderBy("day")
    tracked_values = struct(*TRACKED_COLUMNS)
    versions = (
        listings.withColumn(
            "changed",
            ~tracked_values.eqNullSafe(lag(tracked_values).over(campaign_window)),
        )
        .withColumn("version", count_if("changed").over(campaign_window).cast("int"))
        .groupBy("campaign_id", "version", *TRACKED_COLUMNS)
        .agg(F.min("day").alias("valid_from"), F.max("day").alias("last_seen"))
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy("campaign_id").orderBy("version")
    )
    return versions.select(
        "campaign_id",
        "version",
        *TRACKED_COLUMNS,
        "valid_from",
        valid_to.alias("valid_to"),
        "last_seen",
    )


def story_campaign_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each story campaign's names, statuses and objectives with their validity intervals."""
    return build_campaign_history(
        extract_listed_campaigns(get_requested_responses(Feeds(spark, data_dir)))
    )
