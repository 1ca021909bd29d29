"""Budget pacing for search campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    datediff,
    isnotnull,
    lag,
    trunc,
    when,
    zeroifnull,
)

from adtally.functions.money import MONEY_TOTAL_TYPE, micros_to_units, ratio
from adtally.plans.search import uncorrected_search_rows
from adtally.sources.feeds import Feeds


def pace_budgets(search: DataFrame) -> DataFrame:
    """Compute daily and month-to-date cost and budget per campaign, and its over-budget streak.

    Campaign-days loaded more than once are deduplicated by taking the maximum cost and budget.
    """
    daily_costs = (
        search.filter(isnotnull("campaign_id"))
        .groupBy("campaign_id", "stats_day")
        .agg(
            zeroifnull(F.max("cost")).alias("cost"),
            micros_to_units(F.max("budget")).alias("budget"),
        )
    )
    campaign_window = Window.partitionBy("campaign_id").orderBy("stats_day")
    month_window = Window.partitionBy("campaign_id", "month").orderBy("stats_day")

    over_budget_date = when(col("cost") > col("budget"), col("stats_day"))
    prev_day_over_budget = (
        lag(over_budget_date).over(campaign_window).eqNullSafe(date_sub("stats_day", 1))
    )
    streak_length = (
        datediff(over_budget_date, F.max("streak_start").over(campaign_window)) + 1
    )
    helper_columns = {
        "streak_start": when(~prev_day_over_budget, over_budget_date),
        "month": trunc("stats_day", "mm"),
    }
    return daily_costs.withColumns(helper_columns).select(
        *daily_costs.columns,
        ratio(col("cost"), col("budget")).alias("budget_used"),
        F.sum("cost").over(month_window).cast(MONEY_TOTAL_TYPE).alias("month_cost"),
        F.sum(zeroifnull("budget"))
        .over(month_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("month_budget"),
        zeroifnull(streak_length).alias("days_over"),
    )


def budget_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily budget pacing for each search campaign."""
    return pace_budgets(uncorrected_search_rows(Feeds(spark, data_dir)))
