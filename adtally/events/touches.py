"""Touch-based install attribution, used to validate the installs that the networks claim."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, struct, when

from adtally.events.log import (
    CLICK,
    CLICK_WINDOW,
    IMPRESSION,
    IMPRESSION_WINDOW,
    join_user_installs,
    get_first_installs,
    find_skewed_users,
    is_event_type,
    filter_user_events,
    once,
    join_catalog,
)
from adtally.functions.calendar import HOUR, SECOND, utc_day
from adtally.sources.feeds import Feeds
from adtally.storage.scratch import materialize

HALF_LIFE = 24 * HOUR

# No download finishes within the short threshold, and few users install after the long one.
SHORT_DELAY_THRESHOLD = 10 * SECOND
LONG_DELAY_THRESHOLD = 24 * HOUR
MIN_TIMED_INSTALLS = 5


def _get_pre_install_touches(
    events: DataFrame, installs: DataFrame, *event_types: str
) -> DataFrame:
    """Return ad events at or before each user's install, with the time to install as `delay`."""
    touches = filter_user_events(events, *event_types).filter(isnotnull("ad_id"))
    joined = join_user_installs(touches, installs, find_skewed_users(events))
    return joined.withColumn("delay", -col("since_install")).filter("delay >= 0")


def _get_claimed_installs(events: DataFrame) -> DataFrame:
    return materialize(
        get_first_installs(events, "ad_id").withColumnRenamed("ad_id", "claimed_ad_id")
    )


def attribute_last_touch(events: DataFrame) -> DataFrame:
    """Attribute each install to its last click, or else last impression, in the lookback window."""
    installs = _get_claimed_installs(events)
    lookback = when(is_event_type(CLICK), CLICK_WINDOW).otherwise(IMPRESSION_WINDOW)
    touch_priority = struct(
        is_event_type(CLICK), "ts", "event_id", "event_type", "ad_id"
    )
    last_touches = (
        _get_pre_install_touches(events, installs, CLICK, IMPRESSION)
        .filter(col("delay") <= lookback)
        .groupBy("user_id")
        .agg(F.max(touch_priority).alias("touch"))
    )
    return installs.join(last_touches, "user_id", "left").selectExpr(
        "user_id",
        "install_ts",
        "claimed_ad_id",
        "coalesce(touch.event_type, 'organic') AS touch_type",
        "touch.event_id AS touch_event_id",
        "touch.ad_id AS credited_ad_id",
        "touch.ad_id <=> claimed_ad_id AS agrees",
    )


def attribute_multi_touch(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute first-click, last-click, linear and time-decay install credit per day and campaign.

    Each user's clicks are pre-aggregated per campaign, so a user's window partition has one row
    per campaign clicked instead of one per click.
    """
    clicks = _get_pre_install_touches(events, get_first_installs(events), CLICK)
    clicks = once(
        clicks.filter(col("delay") <= CLICK_WINDOW),
        *("user_id", "ts", "ad_id", "delay"),
        utc_day("install_ts").alias("stats_day"),
    )
    sort_key = struct("ts", "event_id")
    per_campaign = (
        join_catalog(clicks, catalog, "campaign_id")
        .groupBy("user_id", "stats_day", "campaign_id")
        .agg(
            count("*").alias("touches"),
            F.min(sort_key).alias("earliest"),
            F.max(sort_key).alias("latest"),
            F.sum(F.pow(0.5, col("delay") / HALF_LIFE)).alias("weight"),
        )
    )
    user_window = Window.partitionBy("user_id")
    credits = {
        "first_click": (col("earliest") == F.min("earliest").over(user_window)).cast(
            "bigint"
        ),
        "last_click": (col("latest") == F.max("latest").over(user_window)).cast(
            "bigint"
        ),
        "linear": col("touches") / F.sum("touches").over(user_window),
        "time_decay": col("weight") / F.sum("weight").over(user_window),
    }
    return (
        per_campaign.withColumns(credits)
        .groupBy("stats_day", "campaign_id")
        .agg(*(F.sum(name).alias(name) for name in ("touches", *credits)))
    )


def detect_click_timing_anomalies(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Screen campaigns for fraud using the click-to-install time (CTIT) of their claimed installs.

    Mostly very short delays indicate click injection while the app was already downloading;
    mostly very long delays indicate click flooding, where fake clicks claim organic installs.
    """
    installs = _get_claimed_installs(events)
    delays = (
        _get_pre_install_touches(events, installs, CLICK)
        .filter("ad_id = claimed_ad_id")
        .groupBy("user_id")
        .agg(F.min("delay").alias("delay"))
    )
    installs_with_delay = installs.join(delays, "user_id", "left").withColumnRenamed(
        "claimed_ad_id", "ad_id"
    )
    per_campaign = (
        join_catalog(installs_with_delay, catalog, "campaign_id")
        .groupBy("campaign_id")
        .agg(
            count("*").alias("installs"),
            count("delay").alias("timed"),
            count_if(col("delay") < SHORT_DELAY_THRESHOLD).alias("too_fast"),
            count_if(col("delay") > LONG_DELAY_THRESHOLD).alias("too_slow"),
        )
    )
    verdict = (
        when(col("timed") < MIN_TIMED_INSTALLS, "too_few")
        .when(expr("2 * too_fast > timed"), "injection")
        .when(expr("2 * too_slow > timed"), "flooding")
        .otherwise("ok")
    )
    return per_campaign.withColumn("verdict", verdict)


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's last-touch attribution with the ad that claims their install."""
    return attribute_last_touch(Feeds(spark, data_dir)["ad_events"])


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute campaign credit under four attribution models from the full event log."""
    feeds = Feeds(spark, data_dir)
    return attribute_multi_touch(feeds["ad_events"], feeds["ad_catalog"])


def click_timing_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen each campaign for click injection and click flooding using the full event log."""
    feeds = Feeds(spark, data_dir)
    return detect_click_timing_anomalies(feeds["ad_events"], feeds["ad_catalog"])
