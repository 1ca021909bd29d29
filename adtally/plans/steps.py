"""Intermediate load results, for tracing a metric from its source feed to the target table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.accounts.hierarchy import get_latest_accounts
from adtally.accounts.roster import get_active_accounts
from adtally.days import DayRange
from adtally.operators.verdicts import filter_rejected
from adtally.plans.attribution import attribution_rows, aggregate_installs
from adtally.plans.retention import (
    DIMENSIONS,
    filter_detail_rows,
    compute_install_subtotals,
    retention_rows,
)
from adtally.plans.search import (
    get_client_lines,
    extract_conversion_rows,
    search_rows,
    sum_counted_conversions,
)
from adtally.plans.social import flatten_insights, get_requested_insights, social_rows
from adtally.plans.story import extract_first_buckets, get_requested_responses
from adtally.plans.unified import (
    attribute_installs,
    compute_billed_spend,
    normalize_search_spend,
    normalize_social_spend,
    union_networks,
)
from adtally.settings import REPORTING_PERIOD
from adtally.sources.feeds import Feeds
from adtally.sources.story_responses import extract_listed_campaigns


def latest_account_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per search account with its most recently listed name."""
    return get_latest_accounts(Feeds(spark, data_dir)["account_listing"])


def counted_search_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily install conversions used to correct the search campaigns."""
    feeds = Feeds(spark, data_dir)
    conversions = extract_conversion_rows(
        get_client_lines(feeds["search_report_lines"])
    )
    return sum_counted_conversions(conversions, feeds["conversion_types"])


def active_social_accounts(
    spark: SparkSession, data_dir: str, days: DayRange = REPORTING_PERIOD
) -> DataFrame:
    """Return the active accounts included in the social load."""
    return get_active_accounts(Feeds(spark, data_dir)["account_roster"], days)


def flattened_insights(
    spark: SparkSession, data_dir: str, days: DayRange = REPORTING_PERIOD
) -> DataFrame:
    """Return all accepted social records with actions pivoted, including superseded versions."""
    validated_df = get_requested_insights(
        Feeds(spark, data_dir)["social_insights"], days
    )
    return flatten_insights(validated_df, active_social_accounts(spark, data_dir, days))


def story_listed_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the story campaigns listed for each day, including those without metrics."""
    return extract_listed_campaigns(get_requested_responses(Feeds(spark, data_dir)))


def story_first_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily story metrics, including those for unlisted campaigns."""
    return extract_first_buckets(get_requested_responses(Feeds(spark, data_dir)))


def story_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the story responses that the load quarantines, with the network's error details."""
    return filter_rejected(get_requested_responses(Feeds(spark, data_dir))).select(
        *(
            "response_id",
            "endpoint",
            "ad_account_id",
            "campaign_id",
            "start_day",
            "verdict",
        ),
        *("envelope.error_code", "envelope.debug_message"),
    )


def retention_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current retention rows, excluding the provider's `all` subtotal rows."""
    return filter_detail_rows(retention_rows(Feeds(spark, data_dir)))


def retention_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the install subtotals that a refresh adds to the retention table."""
    subtotals_df = compute_install_subtotals(retention_details(spark, data_dir))
    return subtotals_df.select("stats_day", *DIMENSIONS, "installs")


def daily_ad_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attributed installs per day and ad, including those without spend."""
    return aggregate_installs(attribution_rows(Feeds(spark, data_dir)), "ad")


def daily_campaign_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attributed installs per day and campaign, including those without spend."""
    return aggregate_installs(attribution_rows(Feeds(spark, data_dir)), "campaign")


def search_spend_with_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unified fact table's search rows, before the account code join fans them out."""
    spend = normalize_search_spend(search_rows(Feeds(spark, data_dir))).distinct()
    return attribute_installs(
        spend, daily_campaign_installs(spark, data_dir), "campaign"
    )


def social_spend_with_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unified fact table's social rows, before the account code join fans them out."""
    spend = normalize_social_spend(social_rows(Feeds(spark, data_dir))).distinct()
    return attribute_installs(spend, daily_ad_installs(spark, data_dir), "ad")


def network_spend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return search and social rows normalized for the fact table, before deduplication."""
    return union_networks(*Feeds(spark, data_dir).derive(search_rows, social_rows))


def coded_spend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's spend rows with their network, repeated for each account code."""
    return compute_billed_spend(Feeds(spark, data_dir))
