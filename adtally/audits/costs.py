"""Audits of cost that is deduplicated, duplicated or mislabelled in the unified fact table load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from adtally.functions.codes import OTHER_PLATFORM
from adtally.functions.money import MONEY_TOTAL_TYPE, total
from adtally.functions.names import has_story_tokens
from adtally.operators.frames import with_constant_columns, union_by_name
from adtally.operators.joins import join_lookup
from adtally.plans.search import search_rows, uncorrected_search_rows
from adtally.plans.social import social_rows
from adtally.plans.story import story_rows
from adtally.plans.unified import SPEND_COLUMNS, count_codes_per_account, union_networks
from adtally.sources.feeds import Feeds

_CAMPAIGN_COLUMNS = ("network", "campaign_id", "campaign_name")


def reconcile_costs(
    search: DataFrame, social: DataFrame, account_codes: DataFrame
) -> DataFrame:
    """Reconcile loaded cost with the unified fact table's cost, per network, account and day.

    Deduplicating identical rows removes `merged_cost`, and the join fan-out for accounts with
    multiple codes adds `repeated_cost`.
    """
    daily_costs = (
        union_networks(search, social)
        .groupBy("network", *SPEND_COLUMNS)
        .agg(F.sum("cost").alias("cost_of_copies"))
        .groupBy("network", "account_id", "stats_day")
        .agg(
            total("cost_of_copies", MONEY_TOTAL_TYPE).alias("loaded_cost"),
            total("cost", MONEY_TOTAL_TYPE).alias("kept_cost"),
        )
    )
    costs_with_code_counts = join_lookup(
        daily_costs, count_codes_per_account(account_codes), ["account_id"]
    )
    return costs_with_code_counts.fillna({"codes": 1}).selectExpr(
        "network",
        "account_id",
        "stats_day",
        "loaded_cost",
        f"CAST(loaded_cost - kept_cost AS {MONEY_TOTAL_TYPE}) AS merged_cost",
        f"CAST(kept_cost * (codes - 1) AS {MONEY_TOTAL_TYPE}) AS repeated_cost",
        f"CAST(kept_cost * codes AS {MONEY_TOTAL_TYPE}) AS unified_cost",
    )


def _select_naming_violations(
    df: DataFrame, network: str, violation: Column
) -> DataFrame:
    invalid_df = with_constant_columns(
        df.filter(violation.isNotNull()), network=network
    )
    return invalid_df.select(
        *_CAMPAIGN_COLUMNS, violation.alias("problem"), "stats_day", "cost"
    )


def find_naming_violations(
    search: DataFrame, social: DataFrame, story: DataFrame
) -> DataFrame:
    """Find campaign names that violate their network's naming convention, with their total cost."""
    social = social.withColumnRenamed("spend", "cost")
    story = story.withColumnsRenamed(
        {"name": "campaign_name", "day": "stats_day", "spend": "cost"}
    )
    no_country = when(~col("country").rlike(r"\A[A-Z]{2}\z"), "no_country")
    no_platform = when(col("platform") == OTHER_PLATFORM, "no_platform")
    incomplete_name = when(
        ~has_story_tokens(col("campaign_name")), "too_few_tokens"
    ).when(col("your_code") == "", "no_code")
    violations = [
        _select_naming_violations(search, "search", no_country),
        _select_naming_violations(social, "social", no_platform),
        _select_naming_violations(story, "story", incomplete_name),
    ]
    return (
        union_by_name(violations)
        .groupBy(*_CAMPAIGN_COLUMNS, "problem")
        .agg(
            F.min("stats_day").alias("first_day"),
            F.max("stats_day").alias("last_day"),
            total("cost", MONEY_TOTAL_TYPE).alias("cost"),
        )
    )


def cost_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the difference between loaded cost and the unified fact table's cost."""
    feeds = Feeds(spark, data_dir)
    return reconcile_costs(
        *feeds.derive(search_rows, social_rows), feeds["account_codes"]
    )


def campaign_naming_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaigns from all networks whose names are missing a country, platform or code."""
    feeds = Feeds(spark, data_dir)
    return find_naming_violations(
        *feeds.derive(uncorrected_search_rows, social_rows, story_rows)
    )
