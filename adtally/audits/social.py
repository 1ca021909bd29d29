"""Audits of the social feed: spend dropped by the load and gaps in daily coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, date_sub, max_by, when

from adtally.accounts.roster import get_active_accounts, get_active_account_days
from adtally.days import DayRange
from adtally.functions.money import MONEY_TOTAL_TYPE, total
from adtally.functions.names import has_platform_token
from adtally.functions.parsing import AMOUNT_TYPE, cast_field
from adtally.operators.frames import with_constant_columns
from adtally.operators.joins import join_lookup
from adtally.plans.social import get_parseable_insights
from adtally.settings import REPORTING_PERIOD
from adtally.sources.feeds import Feeds


def find_dropped_spend(
    insights_df: DataFrame, roster_df: DataFrame, days: DayRange
) -> DataFrame:
    """Sum the latest spend of ads dropped by the load, per account, campaign and reason."""
    latest_spend_df = (
        get_parseable_insights(insights_df, days)
        .groupBy(
            "account_id", "campaign_id", "adset_id", "ad_id", "stats_day", "country"
        )
        .agg(
            max_by(cast_field(col("spend"), AMOUNT_TYPE), "seq").alias("spend"),
            bool_or(has_platform_token(col("campaign_name"))).alias("was_named"),
        )
    )
    active_accounts_df = with_constant_columns(
        get_active_accounts(roster_df, days), on_roster=True
    )
    reason = when(col("on_roster"), "bad_name").otherwise("off_roster")
    return (
        join_lookup(latest_spend_df, active_accounts_df, ["account_id"])
        .filter("on_roster IS NULL OR NOT was_named")
        .groupBy("account_id", "campaign_id", reason.alias("reason"))
        .agg(
            count("*").alias("records"),
            F.min("stats_day").alias("first_day"),
            F.max("stats_day").alias("last_day"),
            total("spend", MONEY_TOTAL_TYPE).alias("spend"),
        )
    )


def find_coverage_gaps(
    insights_df: DataFrame, roster_df: DataFrame, days: DayRange
) -> DataFrame:
    """Find ranges of consecutive days on which an active account has no parseable record."""
    join_keys = ["account_id", "stats_day"]
    reported_df = (
        get_parseable_insights(insights_df, days).select(*join_keys).distinct()
    )
    missing_df = get_active_account_days(roster_df, days).join(
        reported_df, join_keys, "left_anti"
    )

    # Gaps and islands: the date minus its row number is constant across consecutive days.
    row_number = F.row_number().over(
        Window.partitionBy("account_id").orderBy("stats_day")
    )
    return (
        missing_df.withColumn("run", date_sub("stats_day", row_number))
        .groupBy("account_id", "run")
        .agg(
            F.min("stats_day").alias("gap_start"),
            F.max("stats_day").alias("gap_end"),
            count("*").cast("int").alias("days"),
        )
        .drop("run")
    )


def social_dropped_spend(
    spark: SparkSession, data_dir: str, days: DayRange = REPORTING_PERIOD
) -> DataFrame:
    """Report social spend dropped because of off-roster accounts or invalid campaign names."""
    feeds = Feeds(spark, data_dir)
    return find_dropped_spend(feeds["social_insights"], feeds["account_roster"], days)


def social_coverage_gaps(
    spark: SparkSession, data_dir: str, days: DayRange = REPORTING_PERIOD
) -> DataFrame:
    """Report the date ranges to backfill for each social account."""
    feeds = Feeds(spark, data_dir)
    return find_coverage_gaps(feeds["social_insights"], feeds["account_roster"], days)
