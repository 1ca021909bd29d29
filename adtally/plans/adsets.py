"""The unified fact table at ad set level, for provider reports without ad ids."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.concurrency import run_concurrently
from adtally.days import ALL_DAYS, DayRange
from adtally.plans.attribution import aggregate_installs
from adtally.plans.unified import (
    SOCIAL_METRIC_MAPPING,
    attach_account_codes,
    attribute_installs,
    load_fact_sources,
    normalize_search_spend,
    normalize_social_spend,
)
from adtally.schemas import AD_COLUMNS
from adtally.settings import REPORTING_PERIOD
from adtally.sources.feeds import Feeds
from adtally.storage.warehouse import Warehouse

_METRICS = ("impressions", *SOCIAL_METRIC_MAPPING.values())


def build_adset_fact(
    search: DataFrame,
    social: DataFrame,
    campaign_installs: DataFrame,
    adset_installs: DataFrame,
    account_codes: DataFrame,
) -> DataFrame:
    """Like `build_unified_fact`, but aggregate social ads and join their installs per ad set."""
    campaigns = normalize_search_spend(search).distinct().drop(*AD_COLUMNS)
    ads = normalize_social_spend(social).distinct().drop(*AD_COLUMNS)
    sum_exprs = (F.sum(name).alias(name) for name in _METRICS)
    adsets = ads.groupBy(*ads.drop(*_METRICS).columns).agg(*sum_exprs)
    spend = attribute_installs(campaigns, campaign_installs, "campaign").unionByName(
        attribute_installs(adsets, adset_installs, "adset")
    )
    return attach_account_codes(spend, account_codes)


def rebuild_adsets(
    warehouse: Warehouse, account_codes: DataFrame, days: DayRange
) -> None:
    """Rebuild the install totals and the ad set fact for `days` from the stored source tables."""
    attribution = warehouse.attribution_ads.read(days)

    def refresh_install_totals(level: str) -> DataFrame:
        table = warehouse.current_installs(level)
        table.replace_days(days, aggregate_installs(attribution, level))
        return table.read(days)

    sources = run_concurrently(
        warehouse.spark,
        partial(warehouse.search_campaigns.read, days),
        partial(warehouse.social_ads.read, days),
        partial(refresh_install_totals, "campaign"),
        partial(refresh_install_totals, "adset"),
    )
    warehouse.unified_adsets.replace_days(
        days, build_adset_fact(*sources, account_codes)
    )


def unified_adset_performance(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    social_days: DayRange = REPORTING_PERIOD,
) -> DataFrame:
    """Build the ad set fact from the feeds and return the stored table."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    load_fact_sources(feeds, warehouse, days, social_days)
    rebuild_adsets(warehouse, feeds["account_codes"], days)
    return warehouse.unified_adsets.read()
