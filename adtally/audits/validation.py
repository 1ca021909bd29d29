"""Validation of the five report feeds, using the same rules as the loads."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.concurrency import run_concurrently
from adtally.functions.calendar import utc_day
from adtally.operators.frames import with_constant_columns, union_by_name
from adtally.operators.verdicts import OK, filter_rejected
from adtally.plans.provider import ATTRIBUTION_REPORT, RETENTION_REPORT
from adtally.plans.social import judge_insights
from adtally.sources.feeds import Feeds
from adtally.sources.search_reports import is_data_line, judge_lines, parse_report_paths
from adtally.sources.story_responses import judge_responses
from adtally.storage.scratch import materialize
from adtally.storage.warehouse import Warehouse

FEED_VALIDATORS = {
    "attribution_reports": ATTRIBUTION_REPORT.judge,
    "retention_reports": RETENTION_REPORT.judge,
    "search_report_lines": judge_lines,
    "social_insights": judge_insights,
    "story_responses": judge_responses,
}


def _get_rows_to_validate(feeds: Feeds, feed: str) -> DataFrame:
    if feed == "search_report_lines":
        return parse_report_paths(feeds[feed]).filter(is_data_line())
    return feeds[feed]


def _validate_feed(feeds: Feeds, warehouse: Warehouse, feed: str) -> DataFrame:
    """Quarantine a feed's rejected rows and return signed deltas that sum to its verdict counts.

    Every row adds 1 to `OK`. Each rejected row then subtracts 1 from `OK` and adds 1 to its own
    verdict, so the feed is parsed only once.
    """
    feeds.require_columns(feed)
    input_df = _get_rows_to_validate(feeds, feed)
    rejected_df = materialize(
        filter_rejected(FEED_VALIDATORS[feed](input_df)).select(
            *input_df.columns, "verdict"
        )
    )
    warehouse.set_aside(
        feed, with_constant_columns(input_df, verdict=OK).unionByName(rejected_df)
    )
    baseline_df = with_constant_columns(
        input_df.select("fetched_at"), verdict=OK, change=1
    )
    adjustments_df = rejected_df.selectExpr(
        "fetched_at", f"stack(2, '{OK}', -1, verdict, 1) AS (verdict, change)"
    )
    return with_constant_columns(baseline_df.unionByName(adjustments_df), feed=feed)


def validate_feeds(feeds: Feeds, warehouse: Warehouse) -> DataFrame:
    """Quarantine all rejected rows and count the verdicts per feed and fetch day.

    Invalid rows do not fail the job, but a missing column does.
    """
    checks = (
        partial(_validate_feed, feeds, warehouse, feed) for feed in FEED_VALIDATORS
    )
    return (
        union_by_name(run_concurrently(warehouse.spark, *checks))
        .groupBy("feed", utc_day("fetched_at").alias("fetched_day"), "verdict")
        .agg(F.sum("change").alias("row_count"))
        .filter("row_count > 0")
    )


def feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all five feeds and report row counts per verdict."""
    return validate_feeds(Feeds(spark, data_dir), Warehouse.scratch(spark))
