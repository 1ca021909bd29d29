"""Constants and helpers shared by every job that reads the event log.

The log is by far the largest table. It contains duplicates from redelivery and is skewed by
high-volume ads and click bots. Jobs therefore filter event types and prune columns early, aggregate
before shuffling, and never send all raw events for one ad or user to a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, isnotnull, struct

from adtally.functions.calendar import HOUR, elapsed_micros, utc_day
from adtally.operators.joins import hot_keys, join_skewed, join_lookup

# Ad event types.
IMPRESSION = "impression"
CLICK = "click"
VIDEO_VIEW = "video_view"
CONVERSION = "conversion"
INSTALL = "install"

# In-app event types.
SESSION = "session"
REGISTRATION = "af_complete_registration"
CONNECTION = "af_custom_event_linkd_connect"
PURCHASE = "af_purchase"

# Attribution lookback windows: the maximum time from a click or impression to an install.
CLICK_WINDOW = 168 * HOUR
IMPRESSION_WINDOW = 24 * HOUR


def is_event_type(*event_types: str) -> Column:
    """Return true for events of the given types."""
    return col("event_type").isin(*event_types)


def count_events(event_type: str) -> Column:
    """Return an aggregate expression that counts events of the given type."""
    return count_if(is_event_type(event_type))


def stats_day() -> Column:
    """Return the event's UTC date, aliased as `stats_day`."""
    return utc_day("ts").alias("stats_day")


def once(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `event_id` and `columns` and deduplicate. Duplicates are exact and merge map-side."""
    return events.select("event_id", *columns).distinct()


def filter_ad_events(events: DataFrame, *event_types: str) -> DataFrame:
    """Keep events of the given types that have an `ad_id`."""
    return events.filter(is_event_type(*event_types) & isnotnull("ad_id"))


def filter_user_events(events: DataFrame, *event_types: str) -> DataFrame:
    """Keep events of the given types, excluding opted-out users (null `user_id`)."""
    return events.filter(is_event_type(*event_types) & isnotnull("user_id"))


def join_catalog(
    df: DataFrame, catalog: DataFrame, *columns: Column | str, how: str = "inner"
) -> DataFrame:
    """Join catalog columns on `ad_id`. An inner join drops ads missing from the catalog."""
    return join_lookup(df, catalog.select("ad_id", *columns), ["ad_id"], how)


def get_first_installs(events: DataFrame, *columns: str) -> DataFrame:
    """Return each user's earliest install, with `install_ts` and the given event columns."""
    first_install = F.min(struct("ts", "event_id", *columns)).alias("install")
    installs = filter_user_events(events, INSTALL).groupBy("user_id").agg(first_install)
    return installs.selectExpr(
        "user_id",
        "install.ts AS install_ts",
        *(f"install.{name} AS {name}" for name in columns),
    )


def find_skewed_users(events: DataFrame) -> DataFrame:
    """Find users with too many events to process in a single task."""
    return hot_keys(events, "user_id")


def join_user_installs(
    events: DataFrame, installs: DataFrame, skewed_users: DataFrame
) -> DataFrame:
    """Join events to their user's install; `since_install` is negative for pre-install events."""
    joined = join_skewed(events, installs, "user_id", skewed_users)
    return joined.withColumn("since_install", elapsed_micros("install_ts", "ts"))


def days_since_install() -> Column:
    """Return the number of UTC calendar days from the user's install to the event."""
    return datediff(utc_day("ts"), utc_day("install_ts"))
