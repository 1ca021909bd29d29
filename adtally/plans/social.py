"""The social network's daily load: nested insight records, flattened and upserted by key."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, isnull

from adtally.accounts.roster import get_active_accounts
from adtally.concurrency import run_concurrently
from adtally.days import DayRange
from adtally.functions.actions import pivot_actions
from adtally.functions.money import MONEY_TOTAL_TYPE, total
from adtally.functions.names import has_platform_token, platform_from_name
from adtally.functions.parsing import (
    AMOUNT_TYPE,
    COUNT_TYPE,
    has_malformed_number,
    normalize_day,
    cast_field,
)
from adtally.operators.frames import with_column_evaluated_once
from adtally.operators.joins import join_lookup
from adtally.operators.latest import get_latest_per_key
from adtally.operators.verdicts import OK, filter_accepted, with_verdict
from adtally.schemas import SOCIAL_ADS, SOCIAL_KEY
from adtally.settings import REPORTING_PERIOD
from adtally.sources.feeds import Feeds
from adtally.storage.warehouse import Warehouse


def judge_insights(insights: DataFrame) -> DataFrame:
    """Validate raw insight records, adding `stats_day` and `verdict`."""
    return with_verdict(
        with_column_evaluated_once(
            insights, "stats_day", normalize_day(col("date_start"))
        ),
        bad_day=isnull("stats_day"),
        bad_number=has_malformed_number(
            [(col("spend"), AMOUNT_TYPE), (col("impressions"), COUNT_TYPE)]
        ),
        bad_name=~has_platform_token(col("campaign_name")),
    )


def get_parseable_insights(insights: DataFrame, days: DayRange) -> DataFrame:
    """Return the records in `days` with parseable metrics, even if the campaign name is invalid."""
    validated_df = judge_insights(insights)
    return validated_df.filter(
        col("verdict").isin(OK, "bad_name") & days.covers("stats_day")
    )


def get_requested_insights(
    insights: DataFrame, days: DayRange, delivery_states: Sequence[str] | None = None
) -> DataFrame:
    """Validate the records that may fall in `days`, optionally filtering by delivery state."""
    if delivery_states is not None:
        insights = insights.filter(col("delivery_info").isin(list(delivery_states)))
    return judge_insights(insights).filter(days.may_cover("stats_day"))


def flatten_insights(validated_df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Flatten the accepted records for `accounts` to the target schema, keeping all versions."""
    derived_columns = {
        "platform": platform_from_name(col("campaign_name")),
        "spend": cast_field(col("spend"), AMOUNT_TYPE),
        "impressions": cast_field(col("impressions"), COUNT_TYPE),
        **pivot_actions(col("actions"), col("unique_actions")),
    }
    accepted_df = join_lookup(
        filter_accepted(validated_df), accounts, ["account_id"], "left_semi"
    )
    return accepted_df.withColumns(derived_columns).select(*SOCIAL_ADS, "seq")


def get_latest_insights(validated_df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Flatten and deduplicate the accepted records, keeping the highest `seq` for each key."""
    return get_latest_per_key(
        flatten_insights(validated_df, accounts), list(SOCIAL_KEY), ["seq"]
    )


def social_rows(
    feeds: Feeds,
    days: DayRange = REPORTING_PERIOD,
    delivery_states: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows that loading `days` would write to an empty table."""
    validated_df = get_requested_insights(
        feeds["social_insights"], days, delivery_states
    )
    return get_latest_insights(
        validated_df, get_active_accounts(feeds["account_roster"], days)
    ).drop("seq")


def load_social(
    feeds: Feeds,
    warehouse: Warehouse,
    days: DayRange,
    delivery_states: Sequence[str] | None = None,
) -> set[date]:
    """Upsert insights for the accounts active in `days` and quarantine invalid records.

    Existing rows with no match in the feed are preserved, and the stored `seq` prevents a
    late-arriving record from overwriting a newer one. Returns the affected days.
    """
    validated_df = get_requested_insights(
        feeds["social_insights"], days, delivery_states
    )
    latest_df = get_latest_insights(
        validated_df, get_active_accounts(feeds["account_roster"], days)
    )
    _, affected_days = run_concurrently(
        warehouse.spark,
        lambda: warehouse.set_aside("social_insights", validated_df),
        lambda: warehouse.social_ads.upsert(latest_df, list(SOCIAL_KEY), "seq"),
    )
    return affected_days


def aggregate_campaign_delivery(social_ads: DataFrame) -> DataFrame:
    """Aggregate ads, spend, impressions and reported installs by day, account and campaign."""
    return social_ads.groupBy("stats_day", "account_id", "campaign_id").agg(
        count_distinct("ad_id").alias("ads"),
        total("spend", MONEY_TOTAL_TYPE).alias("spend"),
        total("impressions").alias("impressions"),
        total("action_mobile_app_install").alias("installs"),
    )


def social_daily_load(
    spark: SparkSession, data_dir: str, days: DayRange = REPORTING_PERIOD
) -> DataFrame:
    """Load the social insights and return the stored table."""
    warehouse = Warehouse.scratch(spark)
    load_social(Feeds(spark, data_dir), warehouse, days)
    return warehouse.social_ads.read().select(*SOCIAL_ADS)


def social_delivery_filter(
    spark: SparkSession,
    data_dir: str,
    delivery_states: Sequence[str] = ("active", "limited"),
) -> DataFrame:
    """Return daily campaign totals using only records fetched while the campaign was delivering."""
    return aggregate_campaign_delivery(
        social_rows(Feeds(spark, data_dir), delivery_states=delivery_states)
    )
