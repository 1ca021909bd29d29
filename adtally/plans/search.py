"""The search network's daily load.

The campaign report has no platform or usable install count. The platform is looked up by
account, and installs are aggregated from a second report that breaks conversions down by name.

Every load path parses its lines once and stores the valid ones by day, so a late-arriving file, a
reloaded folder or a corrected lookup only requires reprocessing the affected days.
"""

from __future__ import annotations

import re
from collections.abc import Container
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, left, lit, lower, when

from adtally.accounts.managers import get_configured_managers, exclude_managers
from adtally.concurrency import run_concurrently
from adtally.days import ALL_DAYS, DayRange
from adtally.functions.codes import ANDROID, IOS
from adtally.functions.money import micros_to_units
from adtally.functions.names import country_from_name
from adtally.functions.parsing import CONVERSIONS_TYPE
from adtally.operators.joins import join_lookup
from adtally.operators.verdicts import OK, filter_accepted
from adtally.schemas import SEARCH_CAMPAIGNS
from adtally.sources.feeds import Feeds
from adtally.sources.search_reports import (
    CAMPAIGN_LAYOUT,
    CONVERSION_LAYOUT,
    is_data_line,
    judge_lines,
    parse_report_paths,
    read_report_tree,
)
from adtally.storage.scratch import materialize, release_materialized
from adtally.storage.table import collect_distinct_days
from adtally.storage.warehouse import Warehouse

_FEED = "search_report_lines"


def extract_manager_accounts(lines: DataFrame) -> DataFrame:
    """Extract manager accounts from the report paths. A partial archive may not include all."""
    return materialize(get_configured_managers(parse_report_paths(lines)))


def get_client_lines(
    lines: DataFrame, days: DayRange = ALL_DAYS, managers: DataFrame | None = None
) -> DataFrame:
    """Return the client accounts' data lines that may fall in `days`, with validation verdicts.

    Manager account files are excluded because they duplicate their clients' metrics. If `managers`
    is not given, it is derived from the file paths.
    """
    client_lines = exclude_managers(
        parse_report_paths(lines), managers or extract_manager_accounts(lines)
    )
    return judge_lines(client_lines.filter(is_data_line())).filter(
        days.may_cover("stats_day")
    )


def extract_campaign_rows(validated_df: DataFrame) -> DataFrame:
    """Return one row per valid campaign line, before platform and conversions are added."""
    campaigns = CAMPAIGN_LAYOUT.conform(validated_df, "mcc", "account_id")
    derived_columns = {
        "cost": micros_to_units(col("cost_micros")),
        "country": country_from_name(col("campaign_name")),
    }
    return campaigns.withColumns(derived_columns).drop("cost_micros")


def extract_conversion_rows(validated_df: DataFrame) -> DataFrame:
    """Return one row per valid conversion line, whether or not it counts as an install."""
    return CONVERSION_LAYOUT.conform(validated_df, "mcc")


def assign_account_platform(
    campaigns: DataFrame, account_platforms: DataFrame
) -> DataFrame:
    """Add `platform`: iOS if the account has any iOS entry, else Android; null if unmatched."""
    is_ios = bool_or(lower("platform") == "ios")
    platforms = account_platforms.groupBy("account_id").agg(
        when(is_ios, IOS).otherwise(ANDROID).alias("platform")
    )
    return join_lookup(campaigns, platforms, ["account_id"])


def with_times_counted(
    conversions: DataFrame, conversion_types: DataFrame, how: str
) -> DataFrame:
    """Add `times_counted`: the number of install entries matching the name, ignoring case."""
    name_key = lower("conversion_name")
    install_entry_counts = (
        conversion_types.filter(col("is_cal") == 1)
        .groupBy(name_key.alias("name_key"))
        .agg(count("*").alias("times_counted"))
    )
    keyed_df = conversions.withColumn("name_key", name_key)
    return join_lookup(keyed_df, install_entry_counts, ["name_key"], how).drop(
        "name_key"
    )


def sum_counted_conversions(
    conversions: DataFrame, conversion_types: DataFrame
) -> DataFrame:
    """Sum the conversions that count as installs, per day and campaign.

    A name listed twice in the lookup counts twice; `adtally.audits.lookups` reports duplicates.
    """
    install_conversions = with_times_counted(conversions, conversion_types, "inner")
    weighted_sum = F.sum(col("conversions") * col("times_counted")).cast(
        CONVERSIONS_TYPE
    )
    return install_conversions.groupBy("stats_day", "campaign_id").agg(
        weighted_sum.alias("conversions")
    )


def correct_conversions(
    campaigns: DataFrame, conversions: DataFrame, conversion_types: DataFrame
) -> DataFrame:
    """Add each campaign's daily install `conversions`; null if there are none."""
    daily_installs = sum_counted_conversions(conversions, conversion_types)
    return join_lookup(campaigns, daily_installs, ["stats_day", "campaign_id"])


def apply_campaign_corrections(
    campaigns: DataFrame, conversions: DataFrame, lookups: Feeds
) -> DataFrame:
    """Enrich campaigns with platform and conversions, and select the target table's columns."""
    with_platform_df = assign_account_platform(campaigns, lookups["account_platforms"])
    corrected_df = correct_conversions(
        with_platform_df, conversions, lookups["conversion_types"]
    )
    return corrected_df.select(*SEARCH_CAMPAIGNS)


def uncorrected_search_rows(feeds: Feeds, days: DayRange = ALL_DAYS) -> DataFrame:
    """Return campaign rows without platform and conversions, for jobs that only need cost."""
    return extract_campaign_rows(get_client_lines(feeds["search_report_lines"], days))


def search_rows(feeds: Feeds, days: DayRange = ALL_DAYS) -> DataFrame:
    """Return the corrected campaign rows for `days`, without writing to the warehouse."""
    validated_df = get_client_lines(feeds["search_report_lines"], days)
    return apply_campaign_corrections(
        extract_campaign_rows(validated_df),
        extract_conversion_rows(validated_df),
        feeds,
    )


def _materialize_parsed_lines(validated_df: DataFrame) -> DataFrame:
    """Add `folder` and materialize the lines, keeping the raw text only for rejected ones."""
    rejected_text = when(col("verdict") != OK, col("line"))
    folder = left("path", lit(8)).cast("int")
    return materialize(
        validated_df.withColumns({"line": rejected_text, "folder": folder})
    )


def _write_search_tables(
    lines: DataFrame, lookups: Feeds, warehouse: Warehouse, days: Container[date]
) -> None:
    conversions = extract_conversion_rows(lines)
    campaigns = apply_campaign_corrections(
        extract_campaign_rows(lines), conversions, lookups
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.search_conversions.replace_days(days, conversions),
        lambda: warehouse.search_campaigns.replace_days(days, campaigns),
    )


def rebuild_search(lookups: Feeds, warehouse: Warehouse, days: Container[date]) -> None:
    """Rebuild the conversion and campaign tables for `days` from the stored lines."""
    _write_search_tables(warehouse.search_lines.read(days), lookups, warehouse, days)


def load_search(
    feeds: Feeds,
    warehouse: Warehouse,
    days: DayRange = ALL_DAYS,
    managers: DataFrame | None = None,
) -> None:
    """Overwrite `days` with the feed's data and quarantine invalid lines."""
    lines = _materialize_parsed_lines(get_client_lines(feeds[_FEED], days, managers))
    table = warehouse.search_lines
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.set_aside(_FEED, lines),
        lambda: table.replace(table.read_for_change(days), filter_accepted(lines)),
        lambda: _write_search_tables(lines, feeds, warehouse, days),
    )
    release_materialized(lines)


def append_search_lines(
    incoming_df: DataFrame, managers: DataFrame, lookups: Feeds, warehouse: Warehouse
) -> set[date]:
    """Upsert lines deduplicated by path and line number, then rebuild and return affected days."""
    lines = _materialize_parsed_lines(
        get_client_lines(
            incoming_df.dropDuplicates(["path", "line_no"]), managers=managers
        )
    )
    upsert_keys = ["stats_day", "folder", "path", "line_no"]
    affected_days, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.search_lines.upsert(filter_accepted(lines), upsert_keys),
        lambda: warehouse.set_aside(_FEED, lines),
    )
    rebuild_search(lookups, warehouse, affected_days)
    release_materialized(lines)
    return affected_days


def load_search_folder(
    folder: str, managers: DataFrame, lookups: Feeds, warehouse: Warehouse
) -> set[date]:
    """Reload one day folder, replacing all rows previously loaded from it. No others are read.

    Returns the affected days. There may be several, since each line has its own date.
    """
    root, _, folder_name = folder.rstrip("/").rpartition("/")
    if not re.fullmatch("[0-9]{8}", folder_name):
        raise ValueError(f"not a day folder: {folder}")
    lines = _materialize_parsed_lines(
        get_client_lines(
            read_report_tree(warehouse.spark, root, folder_name), managers=managers
        )
    )
    table = warehouse.search_lines
    is_from_folder = col("folder") == int(folder_name)
    affected_days = table.days_with(int(folder_name)) | collect_distinct_days(
        filter_accepted(lines)
    )
    existing_df = table.read_for_change(affected_days)
    merged_df = existing_df.filter(~is_from_folder).unionByName(
        filter_accepted(lines).select(*existing_df.columns)
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.set_aside(_FEED, lines),
        lambda: _write_search_tables(merged_df, lookups, warehouse, affected_days),
    )
    # Replace the old lines last, so that a retry after a failure can still find their days.
    table.replace(existing_df.filter(is_from_folder), filter_accepted(lines))
    release_materialized(lines)
    return affected_days


def search_daily_load(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Load the search reports and return the stored campaign table."""
    warehouse = Warehouse.scratch(spark)
    load_search(Feeds(spark, data_dir), warehouse, days)
    return warehouse.search_campaigns.read()


def search_conversions_load(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Load the conversions-by-name reports and return the stored table."""
    warehouse = Warehouse.scratch(spark)
    load_search(Feeds(spark, data_dir), warehouse, days)
    return warehouse.search_conversions.read()
