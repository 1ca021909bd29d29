"""Tests for the physical plan properties required to run at scale."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout
from threading import Lock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from adtally import DayRange, Feeds
from adtally.events.delivery import campaign_performance_report
from adtally.jobs import discover_jobs
from adtally.operators.joins import join_skewed, join_lookup
from adtally.operators.latest import get_latest_per_key
from adtally.plans.attribution import attribution_rows, aggregate_installs
from adtally.plans.retention import compute_install_subtotals, load_retention
from adtally.plans.search import uncorrected_search_rows
from adtally.plans.social import social_rows
from adtally.streaming.delivery import campaign_hours
from tests.builders import march_date

# The JVM does not JIT-compile methods larger than this; they run interpreted and much slower.
MAX_JIT_METHOD_BYTES = 8000

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
UNMATERIALIZED_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if re.search(r"\.(steps|accounts|events|audits|analytics)\b", job.__module__)
}

_STDOUT_LOCK = Lock()


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@pytest.fixture
def feeds(spark, messy_dir) -> Feeds:
    return Feeds(spark, messy_dir)


@pytest.mark.parametrize("name", UNMATERIALIZED_JOBS)
def test_plans_are_parallel_and_jit_compilable(
    spark, for_each_name, configure, messy_dir, name
):
    def check_plan(name: str) -> None:
        result_df = UNMATERIALIZED_JOBS[name](spark, messy_dir)
        plan = get_query_plan(result_df)
        assert not re.search(r"NestedLoop|EvalPython|InPandas|BroadcastExchange", plan)
        # Only this job needs a cross join: it pairs up sketches, one per media source.
        assert ("Cartesian" in plan) == (name == "approx_audience_overlap")
        assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_query_plan(result_df, "codegen")
        )
        assert max(map(int, method_sizes)) <= MAX_JIT_METHOD_BYTES

    configure({**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"})
    for_each_name(check_plan)


def test_aqe_splits_skewed_join_between_two_aggregations(spark, configure):
    configure(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    ids_df = spark.range(0, 60_000, numPartitions=8)
    facts_df = ids_df.selectExpr(
        "if(id < 40000, 0, id) AS key", "md5(string(id)) AS text"
    )
    lookup_df = ids_df.groupBy(col("id").bitwiseAND(65534).alias("key")).count()
    result_df = (
        join_lookup(facts_df, lookup_df, ["key"])
        .groupBy("key")
        .agg(F.max("text"), F.max("count"))
    )
    result_df.collect()
    assert "skew=true" in get_query_plan(result_df)


def test_hot_key_stays_distributed_across_partitions(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    facts_df = spark.range(0, 8000, numPartitions=8).selectExpr(
        "id", "if(id < 7000, 0, id) AS key"
    )
    lookup_df = spark.range(9000).toDF("key")
    hot_keys_df = spark.range(1).toDF("key")
    joined_df = join_skewed(facts_df, lookup_df, "key", hot_keys_df)
    partition_sizes_df = (
        joined_df.where("key = 0").groupBy(spark_partition_id()).count()
    )
    assert [row["count"] for row in partition_sizes_df.collect()] == [1000] * 7


@pytest.mark.parametrize("hot_keys", [0, 1])
def test_skewed_join_bounds_fact_rows_per_partition(spark, configure, hot_keys):
    configure({**NO_BROADCAST_CONF, "spark.adtally.taskBytes": "12800"})
    facts_df = spark.range(6000).toDF("key")
    joined_df = join_skewed(
        facts_df, facts_df, "key", spark.range(hot_keys).toDF("key")
    )
    partition_sizes_df = joined_df.groupBy(spark_partition_id()).count()
    max_partition_rows, total_rows = partition_sizes_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert max_partition_rows <= 300 and total_rows == 6000


def test_event_scan_uses_predicate_pushdown_and_column_pruning(spark, messy_dir):
    plan = get_query_plan(campaign_performance_report(spark, messy_dir), "formatted")
    assert "In(event_type, [click,impression])" in plan
    read_schema = (
        "event_id:bigint,ts:timestamp,event_type:string,ad_id:string,cost_micros:bigint"
    )
    assert f"ReadSchema: struct<{read_schema}>" in plan


def assert_events_aggregated_before_ad_shuffle(df: DataFrame) -> None:
    lines = get_query_plan(df).splitlines()
    exchange_indices = [
        i for i, line in enumerate(lines) if re.search(r"ing\(_key_hash\S+ ad_id", line)
    ]
    shuffle_inputs = [
        next(filter(re.compile("Aggregate|Scan").search, lines[i:]))
        for i in exchange_indices
    ]
    (event_aggregate,) = [node for node in shuffle_inputs if "FileScan" not in node]
    assert re.search(r"functions=\[(sum|count)", event_aggregate)


@pytest.mark.parametrize(
    "report",
    [
        "campaign_performance_report",
        "conversions_by_name_report",
        "local_day_stats_report",
    ],
)
def test_reports_aggregate_before_catalog_join(spark, configure, messy_dir, report):
    configure(NO_BROADCAST_CONF)
    assert_events_aggregated_before_ad_shuffle(
        UNMATERIALIZED_JOBS[report](spark, messy_dir)
    )


def test_hourly_totals_aggregate_before_catalog_join(feeds, configure):
    configure(NO_BROADCAST_CONF)
    derived_columns = (
        "date(ts) AS stats_day",
        "ts AS hour_start",
        "ts < received_at AS is_late",
    )
    hourly_df = campaign_hours(
        feeds["ad_events"].selectExpr("*", *derived_columns), feeds["ad_catalog"]
    )
    assert_events_aggregated_before_ad_shuffle(hourly_df)


def test_large_report_is_restated_without_shuffle(feeds):
    plan = get_query_plan(
        attribution_rows(feeds, DayRange(march_date(2), march_date(3))), "formatted"
    )
    assert "hashpartitioning" not in plan
    assert (
        "LessThanOrEqual(from_day,2024-03-03), GreaterThanOrEqual(to_day,2024-03-02)"
        in plan
    )


def test_install_aggregation_prunes_ad_name_column(feeds):
    assert "ad_name" not in get_query_plan(
        aggregate_installs(attribution_rows(feeds), "ad"), "formatted"
    )


def test_selecting_spend_prunes_action_columns(feeds):
    assert "actions" not in get_query_plan(
        social_rows(feeds).select("ad_id", "spend"), "formatted"
    )


def test_search_lines_are_split_once_and_not_shuffled(feeds):
    plan = get_query_plan(uncorrected_search_rows(feeds))
    assert plan.count("regexp_extract_all") == 1
    assert not re.search(r"\bExchange", plan)


def test_subtotals_use_single_scan(feeds, warehouse):
    load_retention(feeds, warehouse)
    assert (
        get_query_plan(compute_install_subtotals(warehouse.retention.read())).count(
            "FileScan"
        )
        == 1
    )


def test_top_campaigns_applies_window_group_limit_before_shuffle(spark, messy_dir):
    plan = get_query_plan(
        UNMATERIALIZED_JOBS["top_campaigns_by_country"](spark, messy_dir)
    )
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_latest_per_key_applies_window_group_limit_before_shuffle(feeds):
    plan = get_query_plan(
        get_latest_per_key(feeds["social_insights"], ["ad_id"], ["seq"])
    )
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)
