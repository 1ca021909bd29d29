"""Share of each campaign's delivery that goes to users who already have the app."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, isnull, when

from adtally.events.log import (
    CLICK,
    IMPRESSION,
    INSTALL,
    SESSION,
    count_events,
    find_skewed_users,
    filter_ad_events,
    filter_user_events,
    once,
    stats_day,
    join_catalog,
)
from adtally.functions.money import (
    MONEY_TOTAL_TYPE,
    micros_to_units,
    per_unit,
    sum_columns,
    total,
)
from adtally.functions.names import retargeting_flag
from adtally.operators.frames import union_by_name
from adtally.operators.joins import join_skewed
from adtally.sources.feeds import Feeds


def aggregate_spend_by_audience(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate delivery, users and cost per day, campaign, retargeting flag and `audience`.

    A user is `existing` strictly after their first install or session and `new` until then.
    Opted-out users are `unknown`, and their events bypass the join on `user_id`.
    """
    first_seen = (
        filter_user_events(events, INSTALL, SESSION)
        .groupBy("user_id")
        .agg(F.min("ts").alias("since"))
    )
    ad_events = filter_ad_events(events, IMPRESSION, CLICK)
    skewed_users = find_skewed_users(events)
    identified_events = join_skewed(
        ad_events.dropna(subset="user_id"), first_seen, "user_id", skewed_users, "left"
    )
    audience_expr = (
        "if(user_id IS NULL, 'unknown', if(since < ts, 'existing', 'new')) AS audience"
    )
    all_events = union_by_name([identified_events, ad_events.filter(isnull("user_id"))])
    per_ad = (
        once(
            all_events,
            stats_day(),
            "ad_id",
            "user_id",
            expr(audience_expr),
            "event_type",
            "cost_micros",
        )
        .groupBy("stats_day", "ad_id", "audience", "user_id")
        .agg(
            count_events(IMPRESSION).alias("impressions"),
            count_events(CLICK).alias("clicks"),
            total("cost_micros").alias("micros"),
        )
    )
    is_retargeting = retargeting_flag(
        when(col("network") == "social", col("campaign_name"))
    )
    group_keys = ["stats_day", "campaign_id", "is_retargeting", "audience"]
    micros = col("micros")
    campaign_day_window = Window.partitionBy("stats_day", "campaign_id")
    return (
        join_catalog(
            per_ad, catalog, "campaign_id", is_retargeting.alias("is_retargeting")
        )
        .groupBy(*group_keys)
        .agg(
            *sum_columns("impressions", "clicks", "micros"),
            count_distinct("user_id").alias("users"),
        )
        .withColumn("cost", micros_to_units(micros).cast(MONEY_TOTAL_TYPE))
        .withColumn(
            "cost_share", per_unit(micros, F.sum(micros).over(campaign_day_window))
        )
        .drop("micros")
    )


def spend_on_existing_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each campaign's daily cost by whether the users reached already had the app."""
    feeds = Feeds(spark, data_dir)
    return aggregate_spend_by_audience(feeds["ad_events"], feeds["ad_catalog"])
