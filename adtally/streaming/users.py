"""Streaming user metrics: click-to-install matching and cohort retention.

Both jobs keep per-user state in Spark's state store, so a batch looks up only its own users. There
is no watermark to evict that state, because events must be counted however late they arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_prepend,
    col,
    collect_list,
    collect_set,
    current_timestamp,
    datediff,
    explode,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    when,
)

from adtally.days import is_in_days
from adtally.events.log import (
    CLICK,
    CLICK_WINDOW,
    INSTALL,
    SESSION,
    is_event_type,
    filter_user_events,
    once,
    stats_day,
)
from adtally.functions.calendar import DAY, SECOND, elapsed_micros
from adtally.operators.frames import with_constant_columns
from adtally.schemas import counts
from adtally.sources.feeds import Feeds
from adtally.storage.table import collect_distinct_days
from adtally.storage.warehouse import Warehouse
from adtally.streaming.backfill import backfill
from adtally.streaming.job import StreamJob

CLICK_WINDOW_DAYS = CLICK_WINDOW // DAY
MAX_COHORT_AGE = 30

CLICK_MATCHES = {
    **counts("install_event_id", "click_event_id", "user_id"),
    "ad_id": "string",
    "delay_seconds": "bigint",
    "claimed": "boolean",
}

_COHORT_AGE = {"cohort_day": "date", "platform": "string", "age": "int"}
COHORT_CURVES = {**_COHORT_AGE, **counts("cohort_size", "retained")}


def match_clicks(installs_df: DataFrame, clicks_df: DataFrame) -> DataFrame:
    """Join each install to the same user's clicks within the lookback window.

    Including the day in the join key reduces skew from very active users and avoids comparing
    clicks from days outside the window.
    """
    install_days_df = installs_df.selectExpr(
        "user_id",
        "event_id AS install_event_id",
        "ts AS install_ts",
        "ad_id AS claiming_ad_id",
        f"explode(sequence(stats_day - {CLICK_WINDOW_DAYS}, stats_day)) AS stats_day",
    )
    return (
        clicks_df.join(install_days_df, ["user_id", "stats_day"])
        .withColumn("delay", elapsed_micros("ts", "install_ts"))
        .filter(col("delay").between(0, CLICK_WINDOW))
        .selectExpr(
            "install_event_id",
            "event_id AS click_event_id",
            "user_id",
            "ad_id",
            f"delay DIV {SECOND} AS delay_seconds",
            "(ad_id = claiming_ad_id) IS TRUE AS claimed",
        )
    )


class ClickMatches(StreamJob):
    """Writes each match between an install and a prior click once, when both have arrived."""

    name = "click_matches"
    feed = "ad_events"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.table = warehouse.table(
            self.name, {**CLICK_MATCHES, "batch_id": "bigint"}, "batch_id"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        installs_df, clicks_df = (
            once(
                filter_user_events(stream_df, event_type),
                "user_id",
                "ts",
                stats_day(),
                "ad_id",
            )
            for event_type in (INSTALL, CLICK)
        )
        return match_clicks(installs_df, clicks_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.replace_partition(batch_id, batch_df)


def track_user_histories(stream_df: DataFrame) -> DataFrame:
    """Aggregate each user's installs and session days, tagged with their batch in `seen`.

    A batch is identified by its start timestamp, which Spark checkpoints and reuses on replay.
    """
    events_df = filter_user_events(stream_df, INSTALL, SESSION).withColumn(
        "seen", current_timestamp()
    )
    install_struct = struct("ts", "event_id", stats_day(), "platform", "seen")
    histories_df = events_df.groupBy("user_id").agg(
        collect_set(when(is_event_type(INSTALL), install_struct)).alias("installs"),
        collect_set(when(is_event_type(SESSION), struct(stats_day(), "seen"))).alias(
            "sessions"
        ),
    )
    return histories_df.withColumn("batch", current_timestamp())


def compute_cohort_deltas(histories_df: DataFrame) -> DataFrame:
    """Compute a batch's net change in `users` per cohort and age; age 0 is the cohort size.

    For each user in the batch, the previous contribution is retracted and the current one is added.
    This handles new users, new sessions and users who change cohort in the same way.
    """

    def exclude_current_batch(array_col: str) -> Column:
        return F.filter(array_col, lambda event: event["seen"] != col("batch")).alias(
            array_col
        )

    retraction = struct(
        exclude_current_batch("installs"),
        exclude_current_batch("sessions"),
        lit(-1).alias("users"),
    )
    addition = struct("installs", "sessions", lit(1).alias("users"))
    session_days = array_distinct("sessions.stats_day")
    ages = transform(session_days, lambda day: datediff(day, "install.stats_day"))
    counted_ages = array_prepend(
        F.filter(ages, lambda age: age.between(1, MAX_COHORT_AGE)), 0
    )
    return (
        histories_df.select(inline(array(retraction, addition)))
        .withColumn("install", array_min("installs"))
        .filter(isnotnull("install"))
        .select("install.stats_day", "install.platform", explode(counted_ages), "users")
        .toDF(*_COHORT_AGE, "users")
        .groupBy(*_COHORT_AGE)
        .agg(F.sum("users").alias("users"))
        .filter("users != 0")
    )


def cohort_curves(age_counts_df: DataFrame) -> DataFrame:
    """Build retention curves from `users` counts, with a row for every age of each nonempty cohort."""
    users_by_age = map_from_entries(collect_list(struct("age", "users"))).alias("users")
    return (
        age_counts_df.groupBy("cohort_day", "platform")
        .agg(users_by_age)
        .filter("users[0] > 0")
        .withColumn("age", explode(sequence(lit(1), lit(MAX_COHORT_AGE))))
        .selectExpr(
            *_COHORT_AGE,
            "users[0] AS cohort_size",
            "coalesce(users[age], 0) AS retained",
        )
    )


class CohortCurves(StreamJob):
    """Maintains each install cohort's size and retained user counts for days 1 to 30."""

    name = "cohort_curves"
    feed = "ad_events"
    output_mode = "update"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        schema = {**_COHORT_AGE, "users": "bigint", "moved": "boolean", "turn": "int"}
        self.counts = warehouse.table(f"streams/{self.name}/counts", schema, "turn")
        self.table = warehouse.table(self.name, COHORT_CURVES, "cohort_day")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return track_user_histories(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Alternate between two partitions so a replayed batch can still read the previous counts.
        write_partition = batch_id % 2
        previous_df = with_constant_columns(
            self.counts.read_partition(1 - write_partition).drop("turn"), moved=False
        )
        deltas_df = with_constant_columns(compute_cohort_deltas(batch_df), moved=True)
        by_cohort_age = previous_df.unionByName(deltas_df).groupBy(*_COHORT_AGE)
        totals_df = by_cohort_age.agg(
            F.sum("users").alias("users"), F.max("moved").alias("moved")
        )
        self.counts.replace_partition(write_partition, totals_df)

        current_df = self.counts.read_partition(write_partition)
        affected_days = collect_distinct_days(current_df.filter("moved"), "cohort_day")
        self.table.replace_days(
            affected_days,
            cohort_curves(current_df.filter(is_in_days("cohort_day", affected_days))),
        )


def stream_click_install_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log and return the stored click-to-install matches."""
    job = ClickMatches(Warehouse.scratch(spark))
    backfill(job, Feeds(spark, data_dir)["ad_events"])
    return job.table.read().select(*CLICK_MATCHES)


def stream_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log and return the stored retention curves."""
    job = CohortCurves(Warehouse.scratch(spark))
    backfill(job, Feeds(spark, data_dir)["ad_events"])
    return job.table.read()
