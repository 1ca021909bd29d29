"""Additive daily campaign metrics and return on ad spend (ROAS) across all three networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, zeroifnull

from adtally.functions.money import (
    CONVERSIONS_TOTAL_TYPE,
    MONEY_TOTAL_TYPE,
    per_unit,
    total,
)
from adtally.operators.frames import with_constant_columns, union_by_name
from adtally.operators.ordered import with_running_totals
from adtally.plans.attribution import attribution_rows
from adtally.plans.search import search_rows
from adtally.plans.social import social_rows
from adtally.plans.story import story_rows
from adtally.sources.feeds import Feeds

CAMPAIGN_DAY_KEYS = ["stats_day", "campaign_id"]

# Each network's source columns for date, cost, impressions, clicks and network-reported installs.
_COMMON_COLUMNS = ("stats_day", "cost", "impressions", "clicks", "claimed")
_NETWORK_COLUMNS = {
    "search": ("stats_day", "cost", "impressions", "clicks", "conversions"),
    "social": (
        "stats_day",
        "spend",
        "impressions",
        "action_link_click",
        "action_mobile_app_install",
    ),
    "story": ("day", "spend", "paid_impressions", "swipes_ups", "total_installs"),
}


def _aggregate_delivery(df: DataFrame, network: str) -> DataFrame:
    df = df.filter(isnotnull("campaign_id")).select(
        "campaign_id", *_NETWORK_COLUMNS[network]
    )
    df = df.toDF("campaign_id", *_COMMON_COLUMNS)
    claimed_installs = F.sum("claimed")
    if network == "search":
        # Identical search rows are duplicate loads, and each row holds the day's total conversions.
        claimed_installs = F.max("claimed")
        grouped_deliveries = df.groupBy(
            *CAMPAIGN_DAY_KEYS, "cost", "impressions", "clicks"
        )
        df = grouped_deliveries.agg(claimed_installs.alias("claimed"))
    daily_metrics = df.groupBy(*CAMPAIGN_DAY_KEYS).agg(
        total("cost", MONEY_TOTAL_TYPE).alias("cost"),
        total("impressions").alias("impressions"),
        total("clicks").alias("clicks"),
        zeroifnull(claimed_installs).cast(CONVERSIONS_TOTAL_TYPE).alias("claimed"),
    )
    return with_constant_columns(daily_metrics, network=network)


def aggregate_network_delivery(
    search: DataFrame, social: DataFrame, story: DataFrame
) -> DataFrame:
    """Aggregate cost, impressions, clicks and `claimed` installs per network, day and campaign."""
    return union_by_name(
        [
            _aggregate_delivery(search, "search"),
            _aggregate_delivery(social, "social"),
            _aggregate_delivery(story, "story"),
        ]
    )


def combine_networks(
    search: DataFrame, social: DataFrame, story: DataFrame, attribution: DataFrame
) -> DataFrame:
    """Return one row of additive metrics per network, day and campaign.

    `claimed` is the network-reported install count. `af_install`, `af_day1` and `revenue` come
    from the attribution provider and default to 0 when missing.
    """
    delivery = aggregate_network_delivery(search, social, story)
    attribution_totals = attribution.groupBy(*CAMPAIGN_DAY_KEYS).agg(
        F.sum("installs").alias("af_install"),
        F.sum("retention_day_1").alias("af_day1"),
        F.sum("revenue").alias("revenue"),
    )
    return delivery.join(attribution_totals, CAMPAIGN_DAY_KEYS, "left").select(
        *("network", *CAMPAIGN_DAY_KEYS, "cost", "impressions", "clicks", "claimed"),
        *(
            zeroifnull(name).alias(name)
            for name in ("af_install", "af_day1", "revenue")
        ),
    )


def build_daily_network_metrics(feeds: Feeds) -> DataFrame:
    """Run `combine_networks` on inputs derived directly from the feeds."""
    return combine_networks(
        *feeds.derive(search_rows, social_rows, story_rows, attribution_rows)
    )


def compute_campaign_roas(daily_metrics: DataFrame) -> DataFrame:
    """Compute each campaign's unit costs and ROAS, and rank it by cost within its network."""
    campaigns = daily_metrics.groupBy("network", "campaign_id").agg(
        count("*").alias("days"),
        total("cost", MONEY_TOTAL_TYPE).alias("cost"),
        total("af_install").alias("af_install"),
        total("af_day1").alias("af_day1"),
        total("revenue", MONEY_TOTAL_TYPE).alias("revenue"),
    )
    sort_order = [desc("cost"), "campaign_id"]
    ranked = with_running_totals(
        with_constant_columns(campaigns, rank=1),
        ["network"],
        sort_order,
        ["rank", "cost"],
    )
    cost = col("cost")
    return ranked.select(
        *campaigns.columns,
        per_unit(cost, col("af_install")).alias("cost_per_install"),
        per_unit(cost, col("af_day1")).alias("cost_per_retained"),
        per_unit(col("revenue"), cost).alias("return_on_spend"),
        col("running_rank").alias("cost_rank"),
        per_unit(col("running_cost"), col("total_cost")).alias("cumulative_share"),
    )


def three_network_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend for all three networks, joined with attributed installs and revenue."""
    return build_daily_network_metrics(Feeds(spark, data_dir)).drop("claimed")


def campaign_return_on_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unit costs and ROAS per campaign across all networks."""
    return compute_campaign_roas(build_daily_network_metrics(Feeds(spark, data_dir)))
