"""Audience metrics: ad reach, frequency and cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    unix_date,
)

from adtally.events.log import (
    CLICK,
    IMPRESSION,
    INSTALL,
    count_events,
    is_event_type,
    filter_ad_events,
    filter_user_events,
    once,
    stats_day,
    join_catalog,
)
from adtally.sources.feeds import Feeds
from adtally.storage.scratch import materialize

REACH_WINDOWS = (1, 7, 30)

# Log2 of the sketch sizes, giving standard errors of about 1.1% and 0.8%.
HLL_LG_CONFIG_K = 13
THETA_LG_NOM_ENTRIES = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

HEAVY_CLICK_SHARE = 0.0015


def compute_frequency_response(
    events_df: DataFrame, catalog_df: DataFrame
) -> DataFrame:
    """Count users, clickers and installers per campaign and impression frequency."""
    deduplicated_df = once(
        filter_user_events(events_df, IMPRESSION, CLICK, INSTALL),
        "user_id",
        "ad_id",
        "event_type",
    )
    user_stats_df = (
        join_catalog(deduplicated_df, catalog_df, "campaign_id")
        .groupBy("campaign_id", "user_id")
        .agg(
            count_events(IMPRESSION).alias("frequency"),
            bool_or(is_event_type(CLICK)).alias("clicked"),
            bool_or(is_event_type(INSTALL)).alias("installed"),
        )
    )
    histogram_df = (
        user_stats_df.filter("frequency > 0")
        .groupBy("campaign_id", "frequency")
        .agg(
            count("*").alias("users"),
            count_if("clicked").alias("clickers"),
            count_if("installed").alias("installers"),
        )
    )
    cumulative_window = Window.partitionBy("campaign_id").orderBy(desc("frequency"))
    return histogram_df.withColumn(
        "reach_at_least", F.sum("users").over(cumulative_window)
    )


def estimate_rolling_reach(events_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return each campaign's daily impressions and estimated reach over 1, 7 and 30 days.

    One HyperLogLog sketch of users is built per campaign and day, and the rolling windows merge
    those sketches rather than raw events.
    """
    impressions_df = once(
        filter_user_events(events_df, IMPRESSION), stats_day(), "user_id", "ad_id"
    )
    daily_df = (
        join_catalog(impressions_df, catalog_df, "campaign_id")
        .groupBy("campaign_id", "stats_day")
        .agg(
            count("*").alias("impressions"),
            hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("seen"),
        )
        .withColumn("day_number", unix_date("stats_day"))
    )
    campaign_window = Window.partitionBy("campaign_id").orderBy("day_number")
    rolling_sketches = {
        f"reach_{window_days}d": hll_union_agg("seen").over(
            campaign_window.rangeBetween(1 - window_days, 0)
        )
        for window_days in REACH_WINDOWS
    }
    reach_cols = [
        hll_sketch_estimate(sketch).alias(name)
        for name, sketch in rolling_sketches.items()
    ]
    return daily_df.select("campaign_id", "stats_day", "impressions", *reach_cols)


def estimate_audience_overlap(events_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Estimate the individual, union and intersection reach for each pair of media sources.

    The log is reduced to one fixed-size theta sketch per source, and only the sketches are joined.
    """
    impressions_df = join_catalog(
        filter_user_events(events_df, IMPRESSION), catalog_df, "media_source"
    )
    audiences_df = materialize(
        impressions_df.filter(isnotnull("media_source"))
        .groupBy("media_source")
        .agg(theta_sketch_agg("user_id", THETA_LG_NOM_ENTRIES).alias("audience"))
    )
    left_df = audiences_df.toDF("source_a", "a")
    right_df = audiences_df.toDF("source_b", "b")
    sketches = {
        "reach_a": col("a"),
        "reach_b": col("b"),
        "reach_either": theta_union("a", "b", THETA_LG_NOM_ENTRIES),
        "reach_both": theta_intersection("a", "b"),
    }
    reach_cols = [
        theta_sketch_estimate(sketch).alias(name) for name, sketch in sketches.items()
    ]
    pairs_df = left_df.join(right_df, expr("source_a < source_b"))
    return pairs_df.select("source_a", "source_b", *reach_cols)


def estimate_cost_quantiles(events_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Estimate the median and tail costs of impressions and clicks, per network and country."""
    priced_df = filter_ad_events(events_df, IMPRESSION, CLICK).filter(
        isnotnull("cost_micros")
    )
    priced_df = once(priced_df, "ad_id", "country", "event_type", "cost_micros")
    cost_quantiles = percentile_approx(
        "cost_micros", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        join_catalog(priced_df, catalog_df, "network")
        .groupBy("network", "country", "event_type")
        .agg(
            count("*").alias("priced_events"),
            *(
                cost_quantiles[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def find_heavy_clickers(
    events_df: DataFrame, min_share: float = HEAVY_CLICK_SHARE
) -> DataFrame:
    """Return the users who account for at least `min_share` of all clicks.

    Deduplicating redelivered clicks already requires a shuffle. Counting per user only adds a
    smaller one, so the counts are exact rather than estimated with a sketch.
    """
    clicks_df = once(filter_user_events(events_df, CLICK), "user_id")
    user_clicks_df = materialize(
        clicks_df.groupBy("user_id").agg(count("*").alias("estimated_clicks"))
    )
    with_total_df = user_clicks_df.withColumn(
        "total_clicks", user_clicks_df.select(F.sum("estimated_clicks")).scalar()
    )
    return with_total_df.filter(
        col("estimated_clicks") >= col("total_clicks") * min_share
    )


def ad_frequency_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's frequency distribution over the full event log."""
    feeds = Feeds(spark, data_dir)
    return compute_frequency_response(feeds["ad_events"], feeds["ad_catalog"])


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's daily and rolling reach over the full event log."""
    feeds = Feeds(spark, data_dir)
    return estimate_rolling_reach(feeds["ad_events"], feeds["ad_catalog"])


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate audience overlap between media sources over the full event log."""
    feeds = Feeds(spark, data_dir)
    return estimate_audience_overlap(feeds["ad_events"], feeds["ad_catalog"])


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cost quantiles over the full event log."""
    feeds = Feeds(spark, data_dir)
    return estimate_cost_quantiles(feeds["ad_events"], feeds["ad_catalog"])


def approx_heavy_clickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with a disproportionate share of clicks in the full event log."""
    return find_heavy_clickers(Feeds(spark, data_dir)["ad_events"])
