"""Streaming ad delivery metrics: hourly campaign totals and budget alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from adtally.events.log import (
    CLICK,
    IMPRESSION,
    INSTALL,
    count_events,
    filter_ad_events,
    stats_day,
    join_catalog,
)
from adtally.functions.calendar import (
    HOUR,
    MINUTE,
    elapsed_micros,
    floor_timestamp,
    utc_day,
)
from adtally.functions.money import sum_columns, total
from adtally.operators.joins import join_lookup
from adtally.operators.ordered import with_running_totals
from adtally.schemas import counts, texts
from adtally.sources.feeds import Feeds
from adtally.storage.scratch import materialize, release_materialized, tracked_steps
from adtally.storage.table import collect_distinct_days
from adtally.storage.warehouse import Warehouse
from adtally.streaming.backfill import backfill
from adtally.streaming.job import StreamJob

LATENESS_THRESHOLD = HOUR

_HOURLY_METRICS = counts(
    "impressions", "clicks", "installs", "cost_micros", "late_events"
)
CAMPAIGN_HOURS = {"hour_start": "timestamp", "campaign_id": "string", **_HOURLY_METRICS}
_DELIVERY_EVENTS = {
    "stats_day": "date",
    "hour_start": "timestamp",
    **counts("event_id", "cost_micros"),
    **texts("event_type", "ad_id"),
    "is_late": "boolean",
}

_CAMPAIGN_DAY = {"campaign_id": "string", "stats_day": "date", "budget": "bigint"}
_MINUTE_TOTALS = {**_CAMPAIGN_DAY, "minute": "timestamp", "cost_micros": "bigint"}
_CHARGES = {**_MINUTE_TOTALS, "ts": "timestamp", "event_id": "bigint"}
BUDGET_ALERTS = {
    **_CAMPAIGN_DAY,
    "alert_event_id": "bigint",
    "alert_ts": "timestamp",
    "day_cost_micros": "bigint",
}


def campaign_hours(events_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Aggregate deduplicated events by hour and campaign; unknown ads share a null campaign."""
    per_ad_df = events_df.groupBy("stats_day", "hour_start", "ad_id").agg(
        count_events(IMPRESSION).alias("impressions"),
        count_events(CLICK).alias("clicks"),
        count_events(INSTALL).alias("installs"),
        total("cost_micros").alias("cost_micros"),
        count_if("is_late").alias("late_events"),
    )
    return _aggregate_hourly(
        join_catalog(per_ad_df, catalog_df, "campaign_id", how="left")
    )


def _aggregate_hourly(partial_totals_df: DataFrame) -> DataFrame:
    return partial_totals_df.groupBy("stats_day", "hour_start", "campaign_id").agg(
        *sum_columns(*_HOURLY_METRICS)
    )


class CampaignHours(StreamJob):
    """Maintains hourly delivery and cost per campaign. Each event counts once, even if late."""

    name = "campaign_hours"
    feed = "ad_events"

    def __init__(self, warehouse: Warehouse, catalog_df: DataFrame) -> None:
        super().__init__(warehouse)
        self.catalog = catalog_df
        hourly_schema = {**CAMPAIGN_HOURS, "stats_day": "date"}
        self.events = self.journal("events", _DELIVERY_EVENTS)
        self.additions = self.journal("additions", hourly_schema)
        self.table = warehouse.table(self.name, hourly_schema, "stats_day")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        derived_cols = {
            "stats_day": utc_day("ts"),
            "hour_start": floor_timestamp("ts", HOUR),
            "is_late": elapsed_micros("ts", "received_at") > LATENESS_THRESHOLD,
        }
        events_df = filter_ad_events(stream_df, IMPRESSION, CLICK, INSTALL)
        return events_df.withColumns(derived_cols).select(*_DELIVERY_EVENTS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_days = collect_distinct_days(batch_df)
        new_events_df = self.events.record_unseen(batch_df, affected_days, batch_id)
        self.additions.record(
            campaign_hours(new_events_df, self.catalog), affected_days, batch_id
        )
        self.table.overwrite_partitions(
            _aggregate_hourly(self.additions.read(affected_days))
        )


def get_budgeted_ads(catalog_df: DataFrame) -> DataFrame:
    """Return ads whose campaign has a positive budget, taken as the maximum across its ads."""
    budgets_df = catalog_df.groupBy("campaign_id").agg(F.max("budget").alias("budget"))
    ads_df = catalog_df.select("ad_id", "campaign_id")
    return join_lookup(
        ads_df, budgets_df.filter("budget > 0"), ["campaign_id"], "inner"
    )


def aggregate_cost_per_minute(charges_df: DataFrame) -> DataFrame:
    """Sum cost per campaign and `minute`, from individual charges or partial totals."""
    return charges_df.groupBy(*_CAMPAIGN_DAY, "minute").agg(*sum_columns("cost_micros"))


def find_budget_crossings(
    minute_totals_df: DataFrame, charges_df: DataFrame
) -> DataFrame:
    """Return the charge at which cumulative spend reaches the budget, per campaign and day.

    A campaign's daily charges may be too large to sort in one task. Per-minute totals locate the
    minute in which the budget is reached, and only its charges are sorted, in parallel blocks.
    """
    campaign_day_window = Window.partitionBy("campaign_id", "stats_day")
    reaches_budget = "spent >= budget AND spent - cost_micros < budget"
    crossing_minutes_df = (
        aggregate_cost_per_minute(minute_totals_df)
        .withColumn(
            "spent", F.sum("cost_micros").over(campaign_day_window.orderBy("minute"))
        )
        .withColumn("day_cost_micros", F.sum("cost_micros").over(campaign_day_window))
        .filter(reaches_budget)
        .selectExpr(
            *_CAMPAIGN_DAY, "minute", "day_cost_micros", "spent - cost_micros AS before"
        )
    )
    candidates_df = join_lookup(
        charges_df, crossing_minutes_df, [*_CAMPAIGN_DAY, "minute"], "inner"
    )
    return (
        with_running_totals(
            materialize(candidates_df),
            [*_CAMPAIGN_DAY],
            ["ts", "event_id"],
            ["cost_micros"],
        )
        .withColumn("spent", col("before") + col("running_cost_micros"))
        .filter(reaches_budget)
        .withColumnsRenamed({"event_id": "alert_event_id", "ts": "alert_ts"})
        .select(*BUDGET_ALERTS)
    )


class BudgetAlerts(StreamJob):
    """Maintains one alert per campaign day that reaches budget. Late charges can move it earlier."""

    name = "budget_alerts"
    feed = "ad_events"

    def __init__(self, warehouse: Warehouse, catalog_df: DataFrame) -> None:
        super().__init__(warehouse)
        self.ads = materialize(get_budgeted_ads(catalog_df))
        self.charges = self.journal("charges", _CHARGES)
        self.minutes = self.journal("minutes", _MINUTE_TOTALS)
        self.table = warehouse.table(self.name, BUDGET_ALERTS, "stats_day")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        charges_df = stream_df.filter("cost_micros > 0").withColumn(
            "minute", floor_timestamp("ts", MINUTE)
        )
        return charges_df.select(
            "event_id", "ts", "minute", stats_day(), "ad_id", "cost_micros"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_days = collect_distinct_days(batch_df)
        charges_df = join_catalog(batch_df, self.ads, "campaign_id", "budget")
        new_charges_df = self.charges.record_unseen(charges_df, affected_days, batch_id)
        self.minutes.record(
            aggregate_cost_per_minute(new_charges_df), affected_days, batch_id
        )
        with tracked_steps() as materialized_dfs:
            alerts_df = find_budget_crossings(
                self.minutes.read(affected_days), self.charges.read(affected_days)
            )
        self.table.overwrite_partitions(alerts_df)
        release_materialized(*materialized_dfs)


def stream_campaign_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log and return the stored hourly totals."""
    feeds = Feeds(spark, data_dir)
    job = CampaignHours(Warehouse.scratch(spark), feeds["ad_catalog"])
    backfill(job, feeds["ad_events"])
    return job.table.read().select(*CAMPAIGN_HOURS)


def stream_budget_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log and return the stored alerts."""
    feeds = Feeds(spark, data_dir)
    job = BudgetAlerts(Warehouse.scratch(spark), feeds["ad_catalog"])
    backfill(job, feeds["ad_events"])
    return job.table.read()
