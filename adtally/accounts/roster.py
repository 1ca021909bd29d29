"""The social account roster: manually maintained intervals during which each account is active."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, isnotnull

from adtally.days import DayRange
from adtally.settings import REPORTING_PERIOD
from adtally.sources.feeds import Feeds


def _filter_overlapping_intervals(roster: DataFrame, days: DayRange) -> DataFrame:
    return roster.filter(
        isnotnull("account_id") & days.overlaps("start_date", "end_date")
    )


def get_active_accounts(roster: DataFrame, days: DayRange) -> DataFrame:
    """Return the accounts active at any point in `days`. They are loaded for the whole range."""
    return _filter_overlapping_intervals(roster, days).select("account_id").distinct()


def get_active_account_days(roster: DataFrame, days: DayRange) -> DataFrame:
    """Return one row per account and `stats_day` in the range on which the account is active."""
    intervals = _filter_overlapping_intervals(roster, days).distinct()
    active_day = explode(days.shared_with("start_date", "end_date")).alias("stats_day")
    return intervals.select("account_id", active_day).distinct()


def build_date_spine(roster: DataFrame, days: DayRange) -> DataFrame:
    """Return one row per active account and day in the range, with an `in_use` flag for the day."""
    intervals = _filter_overlapping_intervals(roster, days).distinct()
    return (
        intervals.withColumn("stats_day", explode(days.as_array()))
        .groupBy("account_id", "stats_day")
        .agg(expr("bool_or(stats_day BETWEEN start_date AND end_date) AS in_use"))
    )


def account_day_spine(
    spark: SparkSession, data_dir: str, days: DayRange = REPORTING_PERIOD
) -> DataFrame:
    """Return the account-days that must be requested from the social network."""
    return build_date_spine(Feeds(spark, data_dir)["account_roster"], days)
