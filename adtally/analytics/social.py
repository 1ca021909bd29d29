"""Social spend by country, by ad set and over time."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count_distinct,
    expr,
    isnotnull,
    size,
    sort_array,
    unix_date,
    when,
    zeroifnull,
)

from adtally.functions.codes import normalize_country
from adtally.functions.money import MONEY_TOTAL_TYPE, per_unit, total
from adtally.operators.allocation import largest_remainder_split
from adtally.operators.frames import union_by_name
from adtally.plans.attribution import attribution_rows, aggregate_installs
from adtally.plans.social import social_rows
from adtally.plans.unified import attribute_installs
from adtally.schemas import INSTALL_TOTALS
from adtally.sources.feeds import Feeds

BASELINE_DAYS = 14
MIN_HISTORY_DAYS = 5
SPIKE_FACTOR = Decimal("2.5")
DROP_FACTOR = Decimal("0.4")


def allocate_installs(social: DataFrame, attribution: DataFrame) -> DataFrame:
    """Allocate each ad's daily installs to its countries as integers, weighted by impressions.

    The provider does not report installs by country, and the unified fact table repeats the ad's
    total for every country. These allocations sum to that total instead.
    """
    country_metrics = (
        social.filter(isnotnull("ad_id"))
        .groupBy(
            "stats_day", "ad_id", normalize_country(col("country")).alias("country")
        )
        .agg(
            total("spend", MONEY_TOTAL_TYPE).alias("cost"),
            total("impressions").alias("impressions"),
        )
    )
    return largest_remainder_split(
        country_metrics.join(
            aggregate_installs(attribution, "ad"), ["stats_day", "ad_id"], "left"
        ),
        groups=["stats_day", "ad_id"],
        weight="impressions",
        totals=list(INSTALL_TOTALS),
        tie_break=asc_nulls_last("country"),
    )


def attribute_adsets(social: DataFrame, attribution: DataFrame) -> DataFrame:
    """Return daily spend and installs per ad set, for provider reports without ad-level detail."""
    adsets = (
        social.filter(isnotnull("adset_id"))
        .groupBy("stats_day", "adset_id")
        .agg(
            count_distinct("ad_id").alias("ads"),
            total("spend", MONEY_TOTAL_TYPE).alias("cost"),
            total("impressions").alias("impressions"),
        )
    )
    return attribute_installs(adsets, aggregate_installs(attribution, "adset"), "adset")


def compute_rolling_cpi(social: DataFrame, attribution: DataFrame) -> DataFrame:
    """Compute each ad's cost per install (CPI) over the last seven days and the previous seven.

    Only days with a spend record are returned. A rising CPI indicates ad fatigue.
    """
    input_dfs = [
        social.selectExpr("ad_id", "stats_day", "coalesce(spend, 0) AS spend"),
        attribution.select("ad_id", "stats_day", "installs"),
    ]
    daily_metrics = (
        union_by_name(input_dfs)
        .filter(isnotnull("ad_id"))
        .groupBy("ad_id", "stats_day")
        .agg(F.sum("spend").alias("spend"), F.sum("installs").alias("installs"))
        .withColumn("day_number", unix_date("stats_day"))
    )
    ad_window = Window.partitionBy("ad_id").orderBy("day_number")
    cost, installs, previous_cost, previous_installs = (
        zeroifnull(F.sum(name).over(ad_window.rangeBetween(*frame_bounds)))
        for frame_bounds in ((-6, 0), (-13, -7))
        for name in ("spend", "installs")
    )
    rolling_metrics = {
        "cost_7d": cost.cast(MONEY_TOTAL_TYPE),
        "installs_7d": installs,
        "cpi_7d": per_unit(cost, installs),
        "previous_installs_7d": previous_installs,
        "previous_cpi_7d": per_unit(previous_cost, previous_installs),
    }
    spend_days = daily_metrics.withColumns(rolling_metrics).filter(isnotnull("spend"))
    return spend_days.select("ad_id", "stats_day", *rolling_metrics)


def detect_spend_anomalies(social: DataFrame) -> DataFrame:
    """Find days when a campaign's spend is far above or below its prior two-week median."""
    daily_costs = (
        social.filter(isnotnull("campaign_id"))
        .groupBy("campaign_id", "stats_day")
        .agg(total("spend", MONEY_TOTAL_TYPE).alias("cost"))
    )
    campaign_window = Window.partitionBy("campaign_id").orderBy(unix_date("stats_day"))
    cost_history = sort_array(
        collect_list("cost").over(campaign_window.rangeBetween(-BASELINE_DAYS, -1))
    )

    # Compare against twice the median to avoid division and keep the arithmetic exact.
    twice_median = expr(
        "get(history, (history_days - 1) >> 1) + get(history, history_days >> 1)"
    )
    anomaly_type = when(col("cost") * 2 >= twice_median * SPIKE_FACTOR, "spike").when(
        col("cost") * 2 <= twice_median * DROP_FACTOR, "drop"
    )
    return (
        daily_costs.withColumn("history", cost_history)
        .withColumn("history_days", size("history"))
        .withColumns(
            {"kind": anomaly_type, "baseline": twice_median.cast("double") / 2}
        )
        .filter(
            f"history_days >= {MIN_HISTORY_DAYS} AND baseline > 0 AND kind IS NOT NULL"
        )
        .select("campaign_id", "stats_day", "kind", "cost", "baseline", "history_days")
    )


def installs_allocated_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return additive social install counts per ad and country."""
    return allocate_installs(
        *Feeds(spark, data_dir).derive(social_rows, attribution_rows)
    )


def adset_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return social spend and attributed installs per ad set."""
    return attribute_adsets(
        *Feeds(spark, data_dir).derive(social_rows, attribution_rows)
    )


def rolling_install_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each social ad's cost per install for the trailing week and the previous week."""
    return compute_rolling_cpi(
        *Feeds(spark, data_dir).derive(social_rows, attribution_rows)
    )


def spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spikes and drops in social campaigns' daily spend."""
    return detect_spend_anomalies(social_rows(Feeds(spark, data_dir)))
