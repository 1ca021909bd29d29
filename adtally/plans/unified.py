"""Unified fact table: daily cost and attributed installs per campaign or ad.

Take care when summing. `af_install` and `af_day1` are totals per ad and day that repeat on each
country's row, and an account billed to two codes has all of its rows duplicated.
`adtally.analytics` provides additive measures, and `adtally.audits.costs` reconciles the differences.
"""

from __future__ import annotations

from collections.abc import Container
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from adtally.concurrency import run_concurrently
from adtally.days import ALL_DAYS, DayRange
from adtally.functions.codes import normalize_country, platform_label
from adtally.functions.names import retargeting_flag
from adtally.operators.frames import cast_to_schema, with_constant_columns
from adtally.operators.joins import join_lookup
from adtally.plans.attribution import (
    aggregate_installs,
    load_attribution,
    merge_install_rollups,
)
from adtally.plans.search import load_search, search_rows
from adtally.plans.social import load_social, social_rows
from adtally.schemas import INSTALL_TOTALS, UNIFIED_ADS
from adtally.settings import FIRST_CLOSE, REOPENED_DAYS, REPORTING_PERIOD
from adtally.sources.feeds import Feeds
from adtally.storage.warehouse import Warehouse

# Placeholder values for search rows in the columns that only the social network reports.
SEARCH_PLACEHOLDERS = {
    "adset_name": "--",
    "adset_id": "0",
    "ad_name": "--",
    "ad_id": "0",
    "views": 0,
    "nique_lin_click": 0,
    "is_retargeting": "FALSE",
}

# Maps the social table's metric columns to their names in the fact table.
SOCIAL_METRIC_MAPPING = {
    "action_video_view": "views",
    "action_link_click": "clicks",
    "uniq_action_link_click": "nique_lin_click",
    "action_mobile_app_install": "conversions",
    "spend": "cost",
}

_JOINED_COLUMNS = (*INSTALL_TOTALS, "code", "media_source")
SPEND_COLUMNS = {
    name: dtype for name, dtype in UNIFIED_ADS.items() if name not in _JOINED_COLUMNS
}


def _to_spend_schema(df: DataFrame) -> DataFrame:
    labels = {
        "platform": platform_label(col("platform")),
        "country": normalize_country(col("country")),
    }
    return cast_to_schema(df.withColumns(labels), SPEND_COLUMNS)


def normalize_search_spend(search: DataFrame) -> DataFrame:
    """Convert search campaign rows to the spend schema without deduplicating."""
    return _to_spend_schema(with_constant_columns(search, **SEARCH_PLACEHOLDERS))


def normalize_social_spend(social: DataFrame) -> DataFrame:
    """Convert social rows to the spend schema. Rows for `UK` and `GB` may become duplicates."""
    flagged = social.withColumn(
        "is_retargeting", retargeting_flag(col("campaign_name"))
    )
    return _to_spend_schema(flagged.withColumnsRenamed(SOCIAL_METRIC_MAPPING))


def union_networks(search: DataFrame, social: DataFrame) -> DataFrame:
    """Union both networks' normalized spend with a `network` column, keeping duplicates."""
    campaigns = with_constant_columns(normalize_search_spend(search), network="search")
    ads = with_constant_columns(normalize_social_spend(social), network="social")
    return campaigns.unionByName(ads).select("network", *SPEND_COLUMNS)


def attribute_installs(
    spend: DataFrame, install_totals: DataFrame, level: str
) -> DataFrame:
    """Left join daily install totals by campaign, ad set or ad. Unmatched rows get nulls."""
    return join_lookup(spend, install_totals, ["stats_day", f"{level}_id"])


def attach_account_codes(spend: DataFrame, account_codes: DataFrame) -> DataFrame:
    """Left join account codes, repeating each row per distinct code and media source."""
    return join_lookup(spend, account_codes.distinct(), ["account_id"])


def count_codes_per_account(account_codes: DataFrame) -> DataFrame:
    """Count each listed account's distinct (code, media source) pairs as `codes`."""
    return account_codes.distinct().groupBy("account_id").agg(count("*").alias("codes"))


def build_unified_fact(
    search: DataFrame,
    social: DataFrame,
    campaign_installs: DataFrame,
    ad_installs: DataFrame,
    account_codes: DataFrame,
) -> DataFrame:
    """Join search and social spend to install totals and account codes.

    Search is joined by campaign, its finest grain, and social by ad. Each network is deduplicated
    because an account may be loaded under two managers. Installs with no matching spend row
    are dropped.
    """
    campaigns = attribute_installs(
        normalize_search_spend(search).distinct(), campaign_installs, "campaign"
    )
    ads = attribute_installs(
        normalize_social_spend(social).distinct(), ad_installs, "ad"
    )
    return attach_account_codes(campaigns.unionByName(ads), account_codes).select(
        *UNIFIED_ADS
    )


def compute_billed_spend(feeds: Feeds) -> DataFrame:
    """Return the fact rows without the install columns, for jobs that only need costs."""
    spend = union_networks(*feeds.derive(search_rows, social_rows)).distinct()
    return attach_account_codes(spend, feeds["account_codes"])


def load_fact_sources(
    feeds: Feeds,
    warehouse: Warehouse,
    days: DayRange,
    social_days: DayRange | None = None,
) -> None:
    """Run the attribution, search and social loads concurrently.

    The social load's date range also determines which accounts are active. Pass `social_days` to
    keep that range fixed while the other feeds are loaded for more days.
    """
    run_concurrently(
        warehouse.spark,
        lambda: load_attribution(feeds, warehouse, days),
        lambda: load_search(feeds, warehouse, days),
        lambda: load_social(feeds, warehouse, social_days or days),
    )


def rebuild_unified(
    warehouse: Warehouse, account_codes: DataFrame, days: DayRange
) -> None:
    """Rebuild and overwrite `days` in the fact table from the stored source tables."""
    merge_install_rollups(warehouse, days)
    tables = (
        warehouse.search_campaigns,
        warehouse.social_ads,
        warehouse.install_rollup("campaign"),
        warehouse.install_rollup("ad"),
    )
    sources = run_concurrently(
        warehouse.spark, *(partial(table.read, days) for table in tables)
    )
    warehouse.unified_ads.replace_days(
        days, build_unified_fact(*sources, account_codes)
    )


def restate_unified(
    warehouse: Warehouse, account_codes: DataFrame, days: Container[date]
) -> None:
    """Rebuild like `rebuild_unified`, but aggregate installs directly from the stored report.

    Unlike the merged rollups, this excludes installs that a restatement has removed.
    """
    tables = (
        warehouse.search_campaigns,
        warehouse.social_ads,
        warehouse.attribution_ads,
    )
    *spend, report = run_concurrently(
        warehouse.spark, *(partial(table.read, days) for table in tables)
    )
    installs = (aggregate_installs(report, level) for level in ("campaign", "ad"))
    warehouse.unified_ads.replace_days(
        days, build_unified_fact(*spend, *installs, account_codes)
    )


def build_unified(
    feeds: Feeds,
    warehouse: Warehouse,
    days: DayRange,
    social_days: DayRange | None = None,
) -> None:
    """Load `days` from the raw feeds and rebuild them in the fact table."""
    load_fact_sources(feeds, warehouse, days, social_days)
    rebuild_unified(warehouse, feeds["account_codes"], days)


def unified_ad_performance(
    spark: SparkSession, data_dir: str, social_days: DayRange = REPORTING_PERIOD
) -> DataFrame:
    """Build the fact table from the full feeds and return the stored result."""
    warehouse = Warehouse.scratch(spark)
    build_unified(Feeds(spark, data_dir), warehouse, ALL_DAYS, social_days)
    return warehouse.unified_ads.read()


def unified_range_rebuild(
    spark: SparkSession,
    data_dir: str,
    first_close: datetime = FIRST_CLOSE,
    reopened_days: DayRange = REOPENED_DAYS,
    social_days: DayRange = REPORTING_PERIOD,
) -> DataFrame:
    """Return the fact table as of `first_close`, with only `reopened_days` rebuilt from all deliveries."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    build_unified(feeds.as_of(first_close), warehouse, ALL_DAYS, social_days)
    load_fact_sources(feeds, warehouse, ALL_DAYS, social_days)
    rebuild_unified(warehouse, feeds["account_codes"], reopened_days)
    return warehouse.unified_ads.read()
