"""Audits of installs with no matching spend, and of network-claimed versus attributed installs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    when,
)

from adtally.analytics.networks import build_daily_network_metrics
from adtally.functions.money import (
    CONVERSIONS_TOTAL_TYPE,
    MONEY_TOTAL_TYPE,
    ratio,
    total,
)
from adtally.operators.joins import join_lookup
from adtally.plans.attribution import attribution_rows
from adtally.plans.search import uncorrected_search_rows
from adtally.plans.social import social_rows
from adtally.sources.feeds import Feeds

# A day is flagged if its two counts differ by more than the larger count divided by this value.
TOLERANCE_DIVISOR = 5


def _with_spend_days(
    installs_df: DataFrame, spend_df: DataFrame, join_key: str, output_col: str
) -> DataFrame:
    spend_days_df = spend_df.groupBy(join_key).agg(
        collect_set("stats_day").alias(output_col)
    )
    return join_lookup(installs_df, spend_days_df, [join_key])


def find_unmatched_installs(
    attribution_df: DataFrame, search_df: DataFrame, social_df: DataFrame
) -> DataFrame:
    """Aggregate attribution rows missing from the unified fact by day, media source and reason."""
    installs_df = _with_spend_days(
        attribution_df, search_df, "campaign_id", "search_days"
    )
    installs_df = _with_spend_days(installs_df, social_df, "ad_id", "social_days")
    match_condition = "array_contains(search_days, stats_day) OR array_contains(social_days, stats_day)"
    reason = (
        when(isnull("campaign_id") & isnull("ad_id"), "no_ids")
        .when(isnotnull("search_days") | isnotnull("social_days"), "other_day")
        .otherwise("unknown_ids")
    )
    return (
        installs_df.filter(f"({match_condition}) IS NOT TRUE")
        .groupBy("stats_day", "media_source", reason.alias("reason"))
        .agg(
            count("*").alias("report_rows"),
            total("installs").alias("installs"),
            total("revenue", MONEY_TOTAL_TYPE).alias("revenue"),
        )
    )


def compare_claimed_installs(daily_metrics_df: DataFrame) -> DataFrame:
    """Compare claimed and attributed installs per campaign, from `build_daily_network_metrics`."""
    claimed = col("claimed")
    attributed = col("af_install")
    exceeds_tolerance = F.abs(claimed - attributed) * TOLERANCE_DIVISOR > greatest(
        claimed, attributed
    )
    return daily_metrics_df.groupBy("network", "campaign_id").agg(
        count("*").alias("days"),
        total(claimed, CONVERSIONS_TOTAL_TYPE).alias("claimed"),
        total(attributed).alias("attributed"),
        ratio(F.sum(claimed), F.sum(attributed)).alias("claim_ratio"),
        count_if(exceeds_tolerance).alias("days_off"),
    )


def installs_without_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report attributed installs missing from the unified fact table, with the reason."""
    feeds = Feeds(spark, data_dir)
    return find_unmatched_installs(
        *feeds.derive(attribution_rows, uncorrected_search_rows, social_rows)
    )


def install_discrepancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the installs each network claims with those the provider attributes to it."""
    return compare_claimed_installs(build_daily_network_metrics(Feeds(spark, data_dir)))
