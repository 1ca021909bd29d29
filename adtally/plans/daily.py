"""The daily run: a single resumable entry point for all loads and the unified fact table."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from adtally.concurrency import run_concurrently
from adtally.days import ALL_DAYS, DayRange
from adtally.functions.money import MONEY_TOTAL_TYPE, total
from adtally.operators.frames import union_by_name
from adtally.plans.adsets import rebuild_adsets
from adtally.plans.attribution import load_attribution
from adtally.plans.event_reports import refresh_event_reports
from adtally.plans.retention import rebuild_subtotals, refresh_retention
from adtally.plans.search import load_search
from adtally.plans.social import load_social
from adtally.plans.story import load_story
from adtally.plans.unified import rebuild_unified
from adtally.settings import REPORTING_PERIOD
from adtally.sources.feeds import Feeds
from adtally.storage import folders
from adtally.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# The stages of each mode. Stages run sequentially; the steps within a stage run concurrently.
MODES = {
    "all": [["attribution", "search", "social"], ["unified", "retention", "story"]],
    "ads": [["attribution"], ["unified"]],
    "unified": [["unified"]],
    "adsets": [["adsets"]],
    "events": [["events"]],
    "search": [["search"]],
    "social": [["social"]],
    "story": [["story"]],
    "retention": [["retention"]],
    "subtotals": [["subtotals"]],
}


@dataclass(frozen=True)
class DailyRun:
    """A pipeline run for one mode and date range.

    Every step is idempotent, so any run can be safely restarted. A run with a `name` also writes
    a completion marker after each step and skips completed steps on restart. If `managers` is
    omitted, the search load excludes the manager accounts found in its feed's paths.
    """

    feeds: Feeds
    warehouse: Warehouse
    mode: str
    days: DayRange
    social_days: DayRange | None = None
    name: str | None = None
    managers: DataFrame | None = None

    def __post_init__(self) -> None:
        if self.mode not in MODES:
            raise ValueError(
                f"unknown mode {self.mode!r}; choose from {', '.join(MODES)}"
            )

    def start(self, should_stop: Callable[[], bool] = lambda: False) -> list[str]:
        """Run the pending steps and return their names.

        `should_stop` is checked after each executed stage to allow a graceful shutdown.
        """
        spark, executed = self.warehouse.spark, []
        completed = folders.children(spark, self._markers) if self.name else []
        for stage in MODES[self.mode]:
            pending = [step for step in stage if step not in completed]
            run_concurrently(
                spark, *(partial(self._run_step, step) for step in pending)
            )
            executed += pending
            if pending and should_stop():
                break
        return executed

    @property
    def _markers(self) -> str:
        return f"{self.warehouse.root}/_runs/{self.name}/{self.mode}_{self.days}"

    def _run_step(self, step: str) -> None:
        feeds = self.feeds
        warehouse = self.warehouse
        days = self.days
        steps = {
            "attribution": lambda: load_attribution(feeds, warehouse, days),
            "search": lambda: load_search(feeds, warehouse, days, self.managers),
            "social": lambda: load_social(feeds, warehouse, self.social_days or days),
            "story": lambda: load_story(feeds, warehouse, days),
            "retention": lambda: refresh_retention(feeds, warehouse, days),
            "subtotals": lambda: rebuild_subtotals(warehouse, days),
            "unified": lambda: rebuild_unified(warehouse, feeds["account_codes"], days),
            "adsets": lambda: rebuild_adsets(warehouse, feeds["account_codes"], days),
            "events": lambda: refresh_event_reports(feeds, warehouse, days),
        }
        log.info("starting %s for %s", step, days)
        steps[step]()
        log.info("finished %s for %s", step, days)
        if self.name:
            folders.touch(warehouse.spark, f"{self._markers}/{step}")


def control_totals(warehouse: Warehouse, days: DayRange = ALL_DAYS) -> DataFrame:
    """Return each table's daily row count and main measure total, labelled by job name."""
    tables = {
        "attribution_ads_load": (warehouse.attribution_ads, "installs"),
        "retention_refresh": (warehouse.retention, "installs"),
        "search_daily_load": (warehouse.search_campaigns, "cost"),
        "search_conversions_load": (warehouse.search_conversions, "conversions"),
        "social_daily_load": (warehouse.social_ads, "spend"),
        "story_daily_load": (warehouse.story_campaigns, "spend"),
        "unified_ad_performance": (warehouse.unified_ads, "cost"),
    }

    def read_amounts(job: str) -> DataFrame:
        table, column = tables[job]
        return table.read(days).selectExpr(
            f"'{job}' AS table_name",
            f"{table.partition_by[0]} AS stats_day",
            f"CAST({column} AS {MONEY_TOTAL_TYPE}) AS amount",
        )

    readers = (partial(read_amounts, job) for job in tables)
    amounts = union_by_name(run_concurrently(warehouse.spark, *readers))
    return amounts.groupBy("table_name", "stats_day").agg(
        count("*").alias("row_count"), total("amount", MONEY_TOTAL_TYPE).alias("total")
    )


def daily_run_with_restart(
    spark: SparkSession, data_dir: str, social_days: DayRange = REPORTING_PERIOD
) -> DataFrame:
    """Simulate a recovery: stop a full run midway, restart it and return the control totals."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run = DailyRun(feeds, warehouse, "all", ALL_DAYS, social_days, name="rehearsal")
    run.start(should_stop=lambda: True)
    run.start()
    return control_totals(warehouse)
