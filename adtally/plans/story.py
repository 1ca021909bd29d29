"""The story network's daily campaign table, built from its JSON responses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, count_if, get, last, lit, max_by, when

from adtally.concurrency import run_concurrently
from adtally.days import ALL_DAYS, DayRange
from adtally.functions.calendar import DEFAULT_ZONE, local_day_bounds
from adtally.functions.money import ecpm, micros_to_units, per_unit
from adtally.functions.names import parse_campaign_name
from adtally.operators.latest import get_latest_per_key
from adtally.operators.verdicts import OK, filter_accepted
from adtally.schemas import STORY_CAMPAIGNS
from adtally.sources.feeds import Feeds
from adtally.sources.story_responses import (
    extract_campaign_series,
    judge_responses,
    extract_listed_campaigns,
)
from adtally.sources.tsv import read_typed_tsv, write_tsv
from adtally.storage.scratch import scratch_path
from adtally.storage.warehouse import Warehouse

# The error code returned when a requested day does not start at midnight in the account's time
# zone, and the time zones that can appear in the error message, in order of precedence.
WRONG_TIME_ZONE_ERROR = "E1008"
ACCOUNT_TIME_ZONES = ("Asia/Shanghai", "America/Los_Angeles")

CAMPAIGN_DAY_KEYS = ["campaign_id", "day"]
_BUCKET_METRICS = (
    "bucket.stats.impressions AS paid_impressions",
    "bucket.stats.swipes AS swipes_ups",
    "bucket.stats.total_installs AS total_installs",
    "bucket.stats.spend AS orig_spend",
)


def extract_first_buckets(validated_df: DataFrame) -> DataFrame:
    """Extract first-day metrics from the latest valid response per campaign and start day.

    If the latest response has no buckets, metrics from earlier responses are discarded too.
    """
    first_buckets = (
        extract_campaign_series(validated_df)
        .withColumns({"day": col("start_day"), "bucket": get("buckets", 0)})
        .selectExpr(
            *CAMPAIGN_DAY_KEYS,
            *_BUCKET_METRICS,
            "response_id",
            "bucket IS NOT NULL AS filled",
        )
    )
    latest_df = get_latest_per_key(first_buckets, CAMPAIGN_DAY_KEYS, ["response_id"])
    return latest_df.filter("filled").drop("response_id", "filled")


def extract_all_buckets(validated_df: DataFrame) -> DataFrame:
    """Explode all daily buckets and keep the latest metrics for each campaign and day."""
    buckets = (
        extract_campaign_series(validated_df)
        .selectExpr("*", "posexplode(buckets) AS (place, bucket)")
        .selectExpr(
            "campaign_id", "start_day + place AS day", "response_id", *_BUCKET_METRICS
        )
    )
    latest_df = get_latest_per_key(buckets, CAMPAIGN_DAY_KEYS, ["response_id"])
    return latest_df.withColumn("spend", micros_to_units(col("orig_spend"))).drop(
        "orig_spend"
    )


def with_unit_costs(metrics: DataFrame) -> DataFrame:
    """Add spend in currency units and cost per thousand impressions, per swipe and per install."""
    spend = col("spend")
    return metrics.withColumn("spend", micros_to_units(col("orig_spend"))).withColumns(
        {
            "paid_ecpm": ecpm(spend, col("paid_impressions")),
            "ecpsu": per_unit(spend, col("swipes_ups")),
            "ecpi": per_unit(spend, col("total_installs")),
        }
    )


def build_campaign_days(validated_df: DataFrame) -> DataFrame:
    """Build one campaign table row for each listed campaign and day that has metrics."""
    joined_df = extract_listed_campaigns(validated_df).join(
        with_unit_costs(extract_first_buckets(validated_df)), CAMPAIGN_DAY_KEYS
    )
    return joined_df.withColumns(parse_campaign_name(col("name"))).select(
        *STORY_CAMPAIGNS
    )


def infer_account_time_zones(validated_df: DataFrame) -> DataFrame:
    """Count failures and infer the required time zone for each account and requested day.

    The network only reports an account's time zone when it rejects a request made in a different
    one, so the last reported zone is forward-filled until the next such error.
    """
    is_zone_error = (
        (col("verdict") == "failed")
        & col("envelope.request_status").eqNullSafe("ERROR")
        & col("envelope.error_code").eqNullSafe(WRONG_TIME_ZONE_ERROR)
    )
    message = when(is_zone_error, col("envelope.debug_message"))
    reported_zone = coalesce(
        *(when(message.contains(zone), zone) for zone in ACCOUNT_TIME_ZONES)
    )
    account_days = validated_df.groupBy(
        "ad_account_id", col("start_day").alias("day")
    ).agg(
        count_if(is_zone_error).alias("zone_errors"),
        count_if(~is_zone_error & (col("verdict") != OK)).alias("other_failures"),
        max_by(
            reported_zone, when(reported_zone.isNotNull(), col("response_id"))
        ).alias("time_zone"),
    )
    account_window = Window.partitionBy("ad_account_id").orderBy("day")
    zone = coalesce(
        last("time_zone", ignorenulls=True).over(account_window), lit(DEFAULT_ZONE)
    )
    filled_df = account_days.withColumn("time_zone", zone)
    return filled_df.withColumns(local_day_bounds(col("day"), col("time_zone")))


def get_requested_responses(feeds: Feeds, days: DayRange = ALL_DAYS) -> DataFrame:
    """Return the responses to requests that start within `days`, with validation verdicts."""
    return judge_responses(feeds["story_responses"].filter(days.covers("start_day")))


def story_rows(feeds: Feeds, days: DayRange = ALL_DAYS) -> DataFrame:
    """Return the campaign rows for `days`, without writing to the warehouse."""
    return build_campaign_days(get_requested_responses(feeds, days))


def _store_responses(validated_df: DataFrame, warehouse: Warehouse) -> set[date]:
    affected_days, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.story_responses.upsert(
            filter_accepted(validated_df), ["start_day", "response_id"]
        ),
        lambda: warehouse.set_aside("story_responses", validated_df),
    )
    return affected_days


def add_story_responses(incoming_df: DataFrame, warehouse: Warehouse) -> set[date]:
    """Upsert new responses, then rebuild and return the days that received a valid response."""
    affected_days = _store_responses(judge_responses(incoming_df), warehouse)
    campaigns = build_campaign_days(warehouse.story_responses.read(affected_days))
    warehouse.story_campaigns.replace_days(affected_days, campaigns)
    return affected_days


def load_story(feeds: Feeds, warehouse: Warehouse, days: DayRange = ALL_DAYS) -> None:
    """Overwrite the days that have campaign rows, and quarantine failed or malformed responses.

    If every request for a day failed, its existing partition is left unchanged.
    """
    validated_df = get_requested_responses(feeds, days)
    run_concurrently(
        warehouse.spark,
        lambda: _store_responses(validated_df, warehouse),
        lambda: warehouse.story_campaigns.overwrite_partitions(
            build_campaign_days(validated_df)
        ),
    )


def export_story_tsv(campaigns: DataFrame, folder: str) -> None:
    """Export campaign rows as TSV files, partitioned by day."""
    write_tsv(campaigns.select(*STORY_CAMPAIGNS), folder, "day")


def load_story_tsv(folder: str, warehouse: Warehouse) -> None:
    """Load a TSV export into the campaign table, overwriting only the days in the folder."""
    campaigns = read_typed_tsv(warehouse.spark, folder, STORY_CAMPAIGNS, "day")
    warehouse.story_campaigns.overwrite_partitions(campaigns)


def story_daily_load(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Load the story responses and return the stored campaign table."""
    warehouse = Warehouse.scratch(spark)
    load_story(Feeds(spark, data_dir), warehouse, days)
    return warehouse.story_campaigns.read()


def story_tsv_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the campaign rows through a TSV export and return the loaded table."""
    folder = scratch_path(spark, "story-tsv")
    warehouse = Warehouse.scratch(spark)
    export_story_tsv(story_rows(Feeds(spark, data_dir)), folder)
    load_story_tsv(folder, warehouse)
    return warehouse.story_campaigns.read()


def story_all_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily campaign metrics, including every day of multi-day requests."""
    return extract_all_buckets(get_requested_responses(Feeds(spark, data_dir)))


def story_account_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure counts, time zone and day bounds per story account and requested day."""
    return infer_account_time_zones(get_requested_responses(Feeds(spark, data_dir)))
