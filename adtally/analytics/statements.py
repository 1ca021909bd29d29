"""Weekly and monthly cost reports from the unified fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_distinct,
    desc,
    expr,
    first,
    isnotnull,
    lag,
    row_number,
    trunc,
    when,
    zeroifnull,
)

from adtally.functions.calendar import week_start
from adtally.functions.money import (
    CONVERSIONS_TOTAL_TYPE,
    MONEY_TOTAL_TYPE,
    ecpm,
    per_unit,
    ratio,
    total,
)
from adtally.operators.joins import join_lookup
from adtally.operators.subtotals import subtotals
from adtally.plans.unified import compute_billed_spend, count_codes_per_account
from adtally.sources.feeds import Feeds

CUBE_DIMENSIONS = ["media_source", "platform", "country", "is_retargeting"]
CUBE_MEASURES = {
    "cost": MONEY_TOTAL_TYPE,
    "impressions": "bigint",
    "clicks": "bigint",
    "conversions": CONVERSIONS_TOTAL_TYPE,
}


def build_weekly_cost_cube(fact_df: DataFrame) -> DataFrame:
    """Aggregate weekly cost, delivery and unit costs for every subset of the four dimensions."""
    fact_with_week = fact_df.withColumn("week", week_start("stats_day"))
    cube = subtotals(
        fact_with_week, "week", CUBE_DIMENSIONS, list(CUBE_MEASURES), with_finest=True
    )
    measures = [
        zeroifnull(name).cast(data_type).alias(name)
        for name, data_type in CUBE_MEASURES.items()
    ]
    cost = col("cost")
    return cube.select("week", "rolled_up", *CUBE_DIMENSIONS, *measures).withColumns(
        {
            "ecpm": ecpm(cost, col("impressions")),
            "cost_per_click": per_unit(cost, col("clicks")),
            "cost_per_conversion": per_unit(cost, col("conversions")),
        }
    )


def get_top_campaigns(fact_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` campaigns by cost per week and country, with their share of total cost.

    The country total is ranked in the same window, ahead of its campaigns. Each task can then drop
    all but its top rows before the shuffle, and computing the shares needs no second pass.
    """
    market_keys = ["week", "country"]
    costs = (
        fact_df.filter(isnotnull("campaign_id"))
        .withColumn("week", week_start("stats_day"))
        .groupingSets(
            [[*market_keys, "campaign_id"], market_keys], *market_keys, "campaign_id"
        )
        .agg(
            total("cost", MONEY_TOTAL_TYPE).alias("cost"),
            total("conversions", CONVERSIONS_TOTAL_TYPE).alias("conversions"),
        )
    )
    rank_window = Window.partitionBy(*market_keys).orderBy(
        isnotnull("campaign_id"), desc("cost"), "campaign_id"
    )
    top_rows = costs.withColumn("place", row_number().over(rank_window)).filter(
        f"place <= {top_n + 1}"
    )
    market_cost = first("cost").over(Window.partitionBy(*market_keys).orderBy("place"))
    return (
        top_rows.withColumn("cost_share", ratio(col("cost"), market_cost))
        .filter("place > 1")
        .selectExpr(
            *market_keys,
            "place - 1 AS position",
            "campaign_id",
            "cost",
            "conversions",
            "cost_share",
        )
    )


def build_monthly_statement(fact_df: DataFrame, account_codes: DataFrame) -> DataFrame:
    """Sum monthly cost per code and media source, with the portion also billed to other codes."""
    statement_keys = ["code", "media_source"]
    campaign_costs = fact_df.groupBy(
        trunc("stats_day", "month").alias("month"),
        *statement_keys,
        "account_id",
        "campaign_id",
    ).agg(
        F.sum("cost").alias("cost"),
        expr("sum(cost) FILTER (WHERE is_retargeting = 'TRUE') AS retargeting_cost"),
    )
    monthly_totals = (
        join_lookup(
            campaign_costs, count_codes_per_account(account_codes), ["account_id"]
        )
        .groupBy("month", *statement_keys)
        .agg(
            count_distinct("account_id").alias("accounts"),
            count_distinct("campaign_id").alias("campaigns"),
            total("cost", MONEY_TOTAL_TYPE).alias("cost"),
            total("retargeting_cost", MONEY_TOTAL_TYPE).alias("retargeting_cost"),
            total(when(col("codes") > 1, col("cost")), MONEY_TOTAL_TYPE).alias(
                "shared_cost"
            ),
        )
    )
    statement_window = Window.partitionBy(*statement_keys).orderBy("month")
    is_consecutive = lag("month").over(statement_window) == add_months("month", -1)
    return monthly_totals.withColumn(
        "previous_cost", when(is_consecutive, lag("cost").over(statement_window))
    )


def unit_costs_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weekly unit cost cube over media source, platform, country and retargeting."""
    return build_weekly_cost_cube(compute_billed_spend(Feeds(spark, data_dir)))


def top_campaigns_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five campaigns by spend for each country and week."""
    return get_top_campaigns(compute_billed_spend(Feeds(spark, data_dir)))


def code_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly statement for each team and agency."""
    feeds = Feeds(spark, data_dir)
    return build_monthly_statement(compute_billed_spend(feeds), feeds["account_codes"])
