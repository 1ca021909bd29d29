"""Ad network delivery reports, computed from the event log instead of downloaded.

Events are pre-aggregated per ad before the catalog join, so high-volume ads do not skew it. A
report for a date range matches the filtered full report, but scans only the events it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, min_by, struct

from adtally.days import ALL_DAYS, DayRange
from adtally.events.log import (
    CLICK,
    CONVERSION,
    IMPRESSION,
    INSTALL,
    VIDEO_VIEW,
    count_events,
    filter_ad_events,
    once,
    stats_day,
    join_catalog,
)
from adtally.functions.actions import build_action_list
from adtally.functions.calendar import (
    MINUTE,
    floor_timestamp,
    local_day,
    local_day_bounds,
    zone_or_default,
)
from adtally.functions.money import micros_to_units, sum_columns, total
from adtally.operators.joins import join_lookup
from adtally.plans.search import with_times_counted
from adtally.sources.feeds import Feeds

# Maps event types to the social network's action types.
ACTION_TYPES = {
    CLICK: "link_click",
    INSTALL: "mobile_app_install",
    VIDEO_VIEW: "video_view",
}

# Every time zone's midnight falls on a UTC quarter hour.
_TZ_OFFSET_GRANULARITY = 15 * MINUTE


def filter_served_rows(report: DataFrame) -> DataFrame:
    """Keep rows with impressions. The search network omits all other rows from its reports."""
    return report.filter(col("impressions") > 0)


def campaign_performance(
    events: DataFrame, catalog: DataFrame, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Aggregate impressions, clicks and cost per UTC day and campaign, for days with impressions.

    If a campaign's ads have conflicting campaign attributes, the ad with the smallest id is used.
    """
    columns = (stats_day(), "ad_id", "event_type", "cost_micros")
    per_ad = (
        once(
            filter_ad_events(events, IMPRESSION, CLICK).filter(days.holds("ts")),
            *columns,
        )
        .groupBy("stats_day", "ad_id")
        .agg(
            count_events(IMPRESSION).alias("impressions"),
            count_events(CLICK).alias("clicks"),
            total("cost_micros").alias("cost_micros"),
        )
    )
    daily = (
        join_catalog(per_ad, catalog, "campaign_id")
        .groupBy("stats_day", "campaign_id")
        .agg(*sum_columns("impressions", "clicks", "cost_micros"))
    )
    attributes = struct("campaign_name", "campaign_state", "account_name", "budget")
    campaigns = catalog.groupBy("campaign_id").agg(
        min_by(attributes, "ad_id").alias("campaign")
    )
    return join_lookup(filter_served_rows(daily), campaigns, ["campaign_id"]).select(
        "stats_day", "campaign_id", "campaign.*", "impressions", "clicks", "cost_micros"
    )


def conversions_by_name(
    events: DataFrame,
    catalog: DataFrame,
    conversion_types: DataFrame,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Count conversions per UTC day, campaign and name, flagging names that count as installs."""
    conversions = filter_ad_events(events, CONVERSION).filter(days.holds("ts"))
    per_ad = (
        once(conversions, stats_day(), "ad_id", "conversion_name")
        .groupBy("stats_day", "ad_id", "conversion_name")
        .agg(count("*").alias("conversions"))
    )
    per_campaign = (
        join_catalog(per_ad, catalog, "campaign_id")
        .groupBy("stats_day", "campaign_id", "conversion_name")
        .agg(*sum_columns("conversions"))
    )
    enriched = with_times_counted(per_campaign, conversion_types, "left")
    return enriched.select(
        *per_campaign.columns, isnotnull("times_counted").alias("counted")
    )


def ad_insights(
    events: DataFrame, catalog: DataFrame, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Aggregate spend, reach and actions per day, ad and country, in the social network's schema.

    Pre-aggregating per user yields all four exact distinct user counts from a single shuffle.
    """
    group_keys = ["stats_day", "ad_id", "country"]
    event_types = [IMPRESSION, *ACTION_TYPES]
    columns = ("ad_id", "country", "user_id", "event_type", "cost_micros")
    per_user = (
        once(
            filter_ad_events(events, *event_types).filter(days.holds("ts")),
            stats_day(),
            *columns,
        )
        .groupBy(*group_keys, "user_id")
        .agg(
            total("cost_micros").alias("micros"),
            *(count_events(event_type).alias(event_type) for event_type in event_types),
        )
    )
    event_counts = {event_type: F.sum(event_type) for event_type in event_types}
    user_counts = {
        event_type: count_if((col(event_type) > 0) & isnotnull("user_id"))
        for event_type in event_types
    }
    insights = per_user.groupBy(*group_keys).agg(
        micros_to_units(F.sum("micros")).alias("spend"),
        event_counts[IMPRESSION].alias("impressions"),
        user_counts[IMPRESSION].alias("reach"),
        *(
            build_action_list(
                {
                    action_type: counts[event_type]
                    for event_type, action_type in ACTION_TYPES.items()
                }
            ).alias(column)
            for column, counts in (
                ("actions", event_counts),
                ("unique_actions", user_counts),
            )
        ),
    )
    hierarchy_columns = ("account_id", "campaign_id", "adset_id")
    enriched = join_catalog(insights, catalog, *hierarchy_columns, how="left")
    return enriched.select(
        "stats_day", *hierarchy_columns, *insights.drop("stats_day").columns
    )


def local_day_stats(
    events: DataFrame, catalog: DataFrame, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Aggregate campaign metrics per day in the account's time zone, as the story network does."""
    zone = zone_or_default(catalog.sparkSession, col("time_zone")).alias("time_zone")
    ad_events = filter_ad_events(events, IMPRESSION, CLICK, INSTALL).filter(
        days.holds("ts", margin_days=1)
    )
    day = local_day("ts", col("time_zone")).alias("local_day")
    metrics = {
        "impressions": count_events(IMPRESSION),
        "swipes": count_events(CLICK),
        "total_installs": count_events(INSTALL),
        "spend_micros": total("cost_micros"),
    }
    per_ad = (
        once(ad_events, "ts", "ad_id", "event_type", "cost_micros")
        .groupBy("ad_id", floor_timestamp("ts", _TZ_OFFSET_GRANULARITY).alias("ts"))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    daily = (
        join_catalog(per_ad, catalog, "campaign_id", zone)
        .groupBy("campaign_id", "time_zone", day)
        .agg(*sum_columns(*metrics))
        .filter(days.covers("local_day"))
    )
    bounds = local_day_bounds(col("local_day"), col("time_zone"))
    return daily.withColumns(bounds).select(
        "campaign_id", "time_zone", "local_day", *bounds, *metrics
    )


def campaign_performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily campaign performance report from the full event log."""
    feeds = Feeds(spark, data_dir)
    return campaign_performance(feeds["ad_events"], feeds["ad_catalog"])


def conversions_by_name_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the conversions-by-name report from the full event log."""
    feeds = Feeds(spark, data_dir)
    return conversions_by_name(
        feeds["ad_events"], feeds["ad_catalog"], feeds["conversion_types"]
    )


def ad_insights_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build nested ad insight records from the full event log."""
    feeds = Feeds(spark, data_dir)
    return ad_insights(feeds["ad_events"], feeds["ad_catalog"])


def local_day_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute campaign metrics per local day from the full event log."""
    feeds = Feeds(spark, data_dir)
    return local_day_stats(feeds["ad_events"], feeds["ad_catalog"])
