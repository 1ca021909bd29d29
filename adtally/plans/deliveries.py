"""Incremental updates of all stored tables from new deliveries, without reading the archive."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from adtally.concurrency import run_concurrently
from adtally.days import DayRange
from adtally.operators.frames import with_constant_columns, union_by_name
from adtally.plans.attribution import load_attribution
from adtally.plans.daily import control_totals
from adtally.plans.retention import restate_retention
from adtally.plans.search import append_search_lines, extract_manager_accounts
from adtally.plans.social import load_social
from adtally.plans.story import add_story_responses
from adtally.plans.unified import restate_unified
from adtally.settings import DELAYED_WEEK, REPORTING_PERIOD
from adtally.sources.feeds import Feeds
from adtally.storage.scratch import materialize
from adtally.storage.warehouse import Warehouse


def apply_deliveries(
    batch: Feeds,
    warehouse: Warehouse,
    managers: DataFrame,
    roster_period: DayRange = REPORTING_PERIOD,
) -> set[date]:
    """Ingest new rows from the five feeds and return the affected days.

    Only those days are read back and rewritten. Deliveries may arrive out of order or repeatedly:
    the tables always match a full load of everything received. `roster_period` is the period whose
    roster determines the social accounts, and must not change between runs.
    """

    def update_fact() -> set[date]:
        days_by_source = run_concurrently(
            warehouse.spark,
            lambda: load_attribution(batch, warehouse),
            lambda: append_search_lines(
                batch["search_report_lines"], managers, batch, warehouse
            ),
            lambda: load_social(batch, warehouse, roster_period),
        )
        fact_days = set().union(*days_by_source)
        restate_unified(warehouse, batch["account_codes"], fact_days)
        return fact_days

    affected_days = run_concurrently(
        warehouse.spark,
        update_fact,
        lambda: restate_retention(batch["retention_reports"], warehouse),
        lambda: add_story_responses(batch["story_responses"], warehouse),
    )
    return set().union(*affected_days)


def new_deliveries_run(
    spark: SparkSession,
    data_dir: str,
    delayed_period: Sequence[datetime] = DELAYED_WEEK,
) -> DataFrame:
    """Ingest the feeds in three runs, the delayed week last, and return control totals per run."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    managers, (start, end) = (
        extract_manager_accounts(feeds["search_report_lines"]),
        delayed_period,
    )
    batches = (feeds.as_of(start), feeds.since(end), feeds.since(start).as_of(end))
    totals = []
    for run, batch in enumerate(batches, start=1):
        apply_deliveries(batch, warehouse, managers)
        totals.append(
            materialize(with_constant_columns(control_totals(warehouse), run=run))
        )
    return union_by_name(totals).select(
        "run", "table_name", "stats_day", "row_count", "total"
    )
