"""Cost per retained user, by campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from adtally.analytics.networks import aggregate_network_delivery
from adtally.functions.money import MONEY_TOTAL_TYPE, per_unit, total
from adtally.operators.frames import with_constant_columns, union_by_name
from adtally.operators.joins import join_lookup
from adtally.plans.directory import extract_entity_occurrences
from adtally.plans.retention import filter_detail_rows, retention_rows
from adtally.plans.search import uncorrected_search_rows
from adtally.plans.social import social_rows
from adtally.plans.story import story_rows
from adtally.sources.feeds import Feeds

RETENTION_AGES_DAYS = (7, 14, 30)
_CAMPAIGN_KEYS = ["status", "network", "campaign_id"]


def build_campaign_name_lookup(occurrences: DataFrame) -> DataFrame:
    """Map each current or former name to its campaign, marking shared names as ambiguous."""
    campaign_names = occurrences.filter("level = 'campaign' AND name IS NOT NULL")
    is_unique = count("*") == 1
    return (
        campaign_names.selectExpr("name AS campaign_name", "network", "entity_id")
        .distinct()
        .groupBy("campaign_name")
        .agg(
            when(is_unique, "campaign").otherwise("ambiguous").alias("status"),
            when(is_unique, F.max("network")).alias("network"),
            when(is_unique, F.max("entity_id")).alias("campaign_id"),
        )
    )


def compute_retention_costs(
    daily_costs: DataFrame, name_lookup: DataFrame, retention: DataFrame
) -> DataFrame:
    """Sum cost, installs and retained users per campaign, and for unmatched or ambiguous names.

    Cost per retained user includes only the days whose cohort has been measured at that age.
    """
    retention_columns = [f"retention_day_{age}" for age in RETENTION_AGES_DAYS]
    sum_exprs = [F.sum(name).alias(name) for name in ("installs", *retention_columns)]
    cohorts = (
        filter_detail_rows(retention)
        .groupBy("campaign_name", "stats_day")
        .agg(*sum_exprs)
    )
    campaign_cohorts = join_lookup(cohorts, name_lookup, ["campaign_name"]).fillna(
        {"status": "unmatched"}
    )
    daily_metrics = union_by_name(
        [campaign_cohorts, with_constant_columns(daily_costs, status="campaign")]
    )
    cost_per_retained = {
        age: per_unit(total(when(isnotnull(name), col("cost"))), total(name))
        for age, name in zip(RETENTION_AGES_DAYS, retention_columns, strict=True)
    }
    return (
        daily_metrics.groupBy(*_CAMPAIGN_KEYS, "stats_day")
        .agg(F.sum("cost").alias("cost"), *sum_exprs)
        .groupBy(*_CAMPAIGN_KEYS)
        .agg(
            total("cost", MONEY_TOTAL_TYPE).alias("cost"),
            total("installs").alias("installs"),
            *(
                total(f"retention_day_{age}").alias(f"retained_{age}")
                for age in RETENTION_AGES_DAYS
            ),
            *(
                expr.alias(f"cost_per_retained_{age}")
                for age, expr in cost_per_retained.items()
            ),
        )
    )


def campaign_retention_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's cost per user retained on days 7, 14 and 30, across renames."""
    plans = (uncorrected_search_rows, social_rows, story_rows, retention_rows)
    search, social, story, retention = Feeds(spark, data_dir).derive(*plans)
    costs = aggregate_network_delivery(
        with_constant_columns(search, conversions=0), social, story
    )
    return compute_retention_costs(
        costs,
        build_campaign_name_lookup(extract_entity_occurrences(search, social, story)),
        retention,
    )
