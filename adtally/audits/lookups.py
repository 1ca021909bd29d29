"""Audits of the manually maintained lookup tables, which have no key constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit, lower, when

from adtally.functions.money import total
from adtally.operators.frames import union_by_name
from adtally.plans.search import (
    extract_campaign_rows,
    get_client_lines,
    extract_conversion_rows,
)
from adtally.plans.social import social_rows
from adtally.sources.feeds import Feeds

_MAX_REPORTED_KEYS = 10


def _select_lookup_keys(
    df: DataFrame, lookup_names: list[str], key: Column, **counts: Column
) -> DataFrame:
    return df.filter(key.isNotNull()).select(
        explode(lit(lookup_names)).alias("lookup"),
        key.alias("lookup_key"),
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    )


def get_lookup_entries(lookups: Feeds) -> DataFrame:
    """Return each row's key from the three lookups, with `entries` = 1 if a join would match it."""
    account_id = col("account_id")
    conversion_name = lower("conversion_name")
    one = lit(1)
    is_counted = col("is_cal").eqNullSafe(1)
    return union_by_name(
        [
            _select_lookup_keys(
                lookups["account_codes"].distinct(),
                ["account_codes"],
                account_id,
                entries=one,
            ),
            _select_lookup_keys(
                lookups["account_platforms"],
                ["account_platforms"],
                account_id,
                entries=one,
            ),
            _select_lookup_keys(
                lookups["conversion_types"],
                ["conversion_types"],
                conversion_name,
                entries=is_counted,
            ),
        ]
    )


def find_lookup_key_issues(
    lookups: Feeds,
    search_df: DataFrame,
    conversions_df: DataFrame,
    social_df: DataFrame,
) -> DataFrame:
    """Find duplicate lookup keys (`repeated`) and referenced keys with no entry (`missing`)."""
    account_id = col("account_id")
    conversion_name = lower("conversion_name")
    one = lit(1)
    key_dfs = [
        get_lookup_entries(lookups),
        _select_lookup_keys(
            search_df, ["account_codes", "account_platforms"], account_id, used_rows=one
        ),
        _select_lookup_keys(social_df, ["account_codes"], account_id, used_rows=one),
        _select_lookup_keys(
            conversions_df, ["conversion_types"], conversion_name, used_rows=one
        ),
    ]
    finding = when(F.count("entries") == 0, "missing").when(
        F.sum("entries") > 1, "repeated"
    )
    return (
        union_by_name(key_dfs)
        .groupBy("lookup", "lookup_key")
        .agg(
            finding.alias("finding"),
            total("entries").alias("entries"),
            total("used_rows").alias("used_rows"),
        )
        .filter(isnotnull("finding"))
    )


def require_unique_lookups(lookups: Feeds) -> None:
    """Raise if a lookup has duplicate keys. Call before a run that must avoid join fan-out."""
    key_counts_df = (
        get_lookup_entries(lookups)
        .groupBy("lookup", "lookup_key")
        .agg(F.sum("entries").alias("n"))
    )
    duplicates = (
        key_counts_df.filter("n > 1")
        .orderBy("lookup", "lookup_key")
        .take(_MAX_REPORTED_KEYS)
    )
    if duplicates:
        formatted_keys = ", ".join(
            f"{row.lookup}[{row.lookup_key}]" for row in duplicates
        )
        raise ValueError(f"lookups repeat keys, among them {formatted_keys}")


def lookup_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing lookup keys and duplicates that would inflate cost or conversions."""
    feeds = Feeds(spark, data_dir)
    lines_df = get_client_lines(feeds["search_report_lines"])
    return find_lookup_key_issues(
        feeds,
        extract_campaign_rows(lines_df),
        extract_conversion_rows(lines_df),
        social_rows(feeds),
    )
