"""Store the six event log reports and refresh them by date range."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from adtally.concurrency import run_concurrently
from adtally.days import ALL_DAYS, DayRange
from adtally.events import cohorts, delivery
from adtally.functions.money import MONEY_TOTAL_TYPE, total
from adtally.operators.frames import union_by_name
from adtally.settings import CLOSING_MONTH, FIRST_EVENT_REPORTS
from adtally.sources.feeds import Feeds
from adtally.storage.table import Table
from adtally.storage.warehouse import Warehouse


@dataclass(frozen=True)
class EventReport:
    """A report's transformation, two control total expressions, date column and input feeds."""

    compute: Callable[..., DataFrame]
    count: str
    amount: str
    day: str = "stats_day"
    feeds: Sequence[str] = ("ad_events", "ad_catalog")


EVENT_REPORTS = {
    "cohort_retention_report": EventReport(
        cohorts.cohort_retention, "installs", "retention_day_7"
    ),
    "ad_kpi_report": EventReport(cohorts.ad_kpis, "installs", "revenue"),
    "campaign_performance_report": EventReport(
        delivery.campaign_performance, "impressions", "cost_micros"
    ),
    "conversions_by_name_report": EventReport(
        delivery.conversions_by_name,
        "conversions",
        "if(counted, conversions, 0)",
        feeds=("ad_events", "ad_catalog", "conversion_types"),
    ),
    "ad_insights_report": EventReport(delivery.ad_insights, "reach", "spend"),
    "local_day_stats_report": EventReport(
        delivery.local_day_stats, "total_installs", "spend_micros", "local_day"
    ),
}


def refresh_event_reports(
    feeds: Feeds, warehouse: Warehouse, days: DayRange
) -> dict[str, Table]:
    """Overwrite `days` in every report table, even with an empty result, and return the tables."""

    def refresh_report(name: str) -> tuple[str, Table]:
        report = EVENT_REPORTS[name]
        report_df = report.compute(*(feeds[feed] for feed in report.feeds), days)
        table = warehouse.table(name, dict(report_df.dtypes), report.day)
        table.replace_days(days, report_df)
        return name, table

    return dict(
        run_concurrently(
            warehouse.spark, *(partial(refresh_report, name) for name in EVENT_REPORTS)
        )
    )


def compute_control_totals(tables: dict[str, Table]) -> DataFrame:
    """Compute the row count and the two control totals per stored report and day."""
    metrics = union_by_name(
        tables[name]
        .read()
        .selectExpr(
            f"'{name}' AS report_name",
            f"{report.day} AS stats_day",
            f"{report.count} AS first_total",
            f"CAST({report.amount} AS {MONEY_TOTAL_TYPE}) AS second_total",
        )
        for name, report in EVENT_REPORTS.items()
    )
    return metrics.groupBy("report_name", "stats_day").agg(
        F.count("*").alias("row_count"),
        total("first_total").alias("first_total"),
        total("second_total", MONEY_TOTAL_TYPE).alias("second_total"),
    )


def event_reports_refresh(
    spark: SparkSession,
    data_dir: str,
    initial_cutoff: datetime = FIRST_EVENT_REPORTS,
    days: DayRange = CLOSING_MONTH,
) -> DataFrame:
    """Store the event reports as of `initial_cutoff`, refresh `days` and return control totals."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    initial_events = feeds["ad_events"].filter(col("received_at") < lit(initial_cutoff))
    refresh_event_reports(feeds.using(ad_events=initial_events), warehouse, ALL_DAYS)
    return compute_control_totals(refresh_event_reports(feeds, warehouse, days))
