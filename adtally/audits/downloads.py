"""Audits of the provider's downloads: coverage, restatements and cross-report reconciliation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    isnotnull,
    lead,
    lit,
    max_by,
    row_number,
    when,
)

from adtally.concurrency import run_concurrently
from adtally.days import DayRange
from adtally.functions.calendar import utc_day
from adtally.functions.codes import PLATFORM_CODES
from adtally.functions.money import total
from adtally.operators.frames import with_constant_columns, union_by_name
from adtally.operators.joins import join_lookup
from adtally.operators.verdicts import filter_accepted
from adtally.plans.attribution import attribution_rows
from adtally.plans.provider import (
    ATTRIBUTION_REPORT,
    RETENTION_REPORT,
    SLICE_KEYS,
    Downloads,
    ProviderReport,
    explode_covered_days,
    filter_to_latest_fetch,
    get_latest_fetch_per_slice,
)
from adtally.plans.retention import filter_detail_rows, retention_rows
from adtally.schemas import DOWNLOAD
from adtally.settings import REPORTING_PERIOD
from adtally.sources.feeds import Feeds
from adtally.storage.scratch import materialize

REPORTS = (ATTRIBUTION_REPORT, RETENTION_REPORT)

# The two reports agree if their counts differ by at most the larger count divided by this value.
AGREEMENT_TOLERANCE_DIVISOR = 20


def reconcile_report_installs(
    attribution_df: DataFrame, retention_df: DataFrame
) -> DataFrame:
    """Compare attribution and retention report installs per day, platform and media source."""
    key_exprs = ("stats_day", "int(platform) AS platform", "media_source")
    report_dfs = [
        attribution_df.selectExpr(*key_exprs, "coalesce(installs, 0) AS ad_installs"),
        filter_detail_rows(retention_df).selectExpr(
            *key_exprs, "coalesce(installs, 0) AS retention_installs"
        ),
    ]
    ad_total = F.sum("ad_installs")
    retention_total = F.sum("retention_installs")
    status = (
        when(retention_total.isNull(), "ads_only")
        .when(ad_total.isNull(), "retention_only")
        .when(
            F.abs(ad_total - retention_total) * AGREEMENT_TOLERANCE_DIVISOR
            <= greatest(ad_total, retention_total),
            "close",
        )
        .otherwise("apart")
    )
    return (
        union_by_name(report_dfs)
        .groupBy("stats_day", "platform", "media_source")
        .agg(
            ad_total.alias("ad_installs"),
            retention_total.alias("retention_installs"),
            status.alias("status"),
        )
    )


def diff_report_versions(attribution_reports_df: DataFrame) -> DataFrame:
    """Return campaigns whose installs changed between consecutive fetches of the same day.

    Each campaign total is emitted twice, as the new value for its own version and as the old value
    for the next version, so a single aggregation can compare them.
    """
    totals_df = materialize(
        ATTRIBUTION_REPORT.conform(ATTRIBUTION_REPORT.judge(attribution_reports_df))
        .groupBy(*DOWNLOAD, "stats_day", "campaign_id")
        .agg(total("installs").alias("installs"))
    )
    fetch_window = Window.partitionBy(*SLICE_KEYS).orderBy("fetched_at")
    versions_df = (
        explode_covered_days(totals_df)
        .select(*SLICE_KEYS, "fetched_at")
        .distinct()
        .withColumn(
            "as_new", when(row_number().over(fetch_window) > 1, col("fetched_at"))
        )
        .withColumn("as_old", lead("fetched_at").over(fetch_window))
    )
    stacked_df = join_lookup(
        totals_df, versions_df, [*SLICE_KEYS, "fetched_at"], "inner"
    ).selectExpr(
        *SLICE_KEYS,
        "campaign_id",
        "stack(2, as_new, NULL, installs, as_old, installs, NULL) AS (fetched_at, older, newer)",
    )
    old_total = F.sum("older")
    new_total = F.sum("newer")
    change_type = (
        when(old_total.isNull(), "added")
        .when(new_total.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        stacked_df.filter(isnotnull("fetched_at"))
        .groupBy(*SLICE_KEYS, "fetched_at", "campaign_id")
        .agg(
            change_type.alias("change"),
            old_total.alias("old_installs"),
            new_total.alias("new_installs"),
        )
        .filter("old_installs IS DISTINCT FROM new_installs")
    )


def slice_coverage(
    report: ProviderReport, feed: DataFrame, days: DayRange
) -> DataFrame:
    """Count a report's downloads and the rows the load would store, per platform and day.

    The feed is parsed once into row counts per download, day and verdict, and the load's own rules
    are applied to those counts.
    """
    platforms = list(PLATFORM_CODES)
    in_scope_df = feed.filter(
        col("platform").isin(platforms) & days.overlaps("from_day", "to_day")
    )
    counts_df = materialize(
        report.judge(in_scope_df).groupBy(*DOWNLOAD, "stats_day", "verdict").count()
    )
    accepted_df = filter_accepted(counts_df)
    latest_fetch_df = get_latest_fetch_per_slice(
        explode_covered_days(
            counts_df if report.empty_download_clears else accepted_df, days
        )
    )
    expected_slices_df = (
        feed.sparkSession.range(1)
        .select(explode(days.as_array()).alias("stats_day"))
        .withColumn("platform", explode(lit(platforms)))
    )
    coverage_dfs = [
        expected_slices_df,
        explode_covered_days(counts_df, days).select(*SLICE_KEYS, "fetched_at"),
        accepted_df.filter(days.covers("stats_day")).selectExpr(
            *SLICE_KEYS, "count AS accepted_rows"
        ),
        filter_to_latest_fetch(accepted_df, latest_fetch_df).selectExpr(
            *SLICE_KEYS, "count AS stored_rows"
        ),
    ]
    status = (
        when(count("stored_rows") > 0, "ok")
        .when(count("accepted_rows") > 0, "cleared")
        .when(count("fetched_at") > 0, "empty")
        .otherwise("missing")
    )
    return (
        with_constant_columns(union_by_name(coverage_dfs), feed=report.feed)
        .groupBy("feed", *SLICE_KEYS)
        .agg(
            count("fetched_at").alias("downloads"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
            total("stored_rows").alias("stored_rows"),
            status.alias("status"),
        )
    )


def compute_install_drift_by_age(report: ProviderReport, feed: DataFrame) -> DataFrame:
    """Measure how far daily installs deviate from their latest value, by fetch `age` in days.

    The age from which the drift stays at zero is the lookback window a refresh needs. A fetch
    counts for every day it would overwrite in the load, with 0 installs where it has no rows.
    The provider's own `all` rows are excluded.
    """
    downloads = Downloads(report, feed)
    conformed_df = report.conform(downloads.judged)
    detail_df = (
        filter_detail_rows(conformed_df) if report is RETENTION_REPORT else conformed_df
    )
    fetch_totals_df = (
        union_by_name([detail_df, explode_covered_days(downloads.restating)])
        .groupBy(*SLICE_KEYS, "fetched_at")
        .agg(total("installs").alias("installs"))
    )
    latest_installs = max_by("installs", "fetched_at").over(
        Window.partitionBy(*SLICE_KEYS)
    )
    return (
        with_constant_columns(fetch_totals_df, feed=report.feed)
        .withColumn("off_by", F.abs(col("installs") - latest_installs))
        .groupBy("feed", datediff(utc_day("fetched_at"), "stats_day").alias("age"))
        .agg(
            count("*").alias("fetches"),
            count_if(col("off_by") > 0).alias("fetches_off"),
            F.sum("installs").alias("installs"),
            F.sum("off_by").alias("installs_off"),
        )
    )


def restatement_settling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long install counts take to stabilize in both provider reports."""
    feeds = Feeds(spark, data_dir)
    return union_by_name(
        compute_install_drift_by_age(report, feeds[report.feed]) for report in REPORTS
    )


def attribution_retention_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile install counts between the attribution and retention reports."""
    return reconcile_report_installs(
        *Feeds(spark, data_dir).derive(attribution_rows, retention_rows)
    )


def restatement_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes in campaign installs between downloads of the attribution report."""
    return diff_report_versions(Feeds(spark, data_dir)["attribution_reports"])


def download_coverage(
    spark: SparkSession, data_dir: str, days: DayRange = REPORTING_PERIOD
) -> DataFrame:
    """Report the download status of each platform and day in both provider reports."""
    feeds = Feeds(spark, data_dir)
    checks = (
        partial(slice_coverage, report, feeds[report.feed], days) for report in REPORTS
    )
    return union_by_name(run_concurrently(spark, *checks))
