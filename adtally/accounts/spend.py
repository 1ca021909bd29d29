"""Search cost rolled up the manager hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from adtally.accounts.hierarchy import get_account_links
from adtally.functions.codes import normalize_account_id
from adtally.functions.money import MONEY_TOTAL_TYPE, total
from adtally.operators.frames import union_by_name
from adtally.operators.graph import compute_shortest_distances
from adtally.operators.joins import join_lookup
from adtally.plans.search import uncorrected_search_rows
from adtally.sources.feeds import Feeds
from adtally.storage.scratch import materialize


def aggregate_account_costs(search: DataFrame) -> DataFrame:
    """Sum cost per account, deduplicating each campaign-day by taking its maximum cost."""
    account_id = normalize_account_id(col("account_id")).alias("account_id")
    daily_costs = search.groupBy(account_id, "stats_day", "campaign_id").agg(
        F.max("cost").alias("cost")
    )
    return daily_costs.groupBy("account_id").agg(F.sum("cost").alias("cost"))


def aggregate_client_costs(edges: DataFrame, costs: DataFrame) -> DataFrame:
    """Aggregate `descendants`, `spending_accounts` and `cost` for each `parent`'s clients.

    Most accounts are leaves with a single manager. They are reachable only through that manager,
    so they are pre-aggregated into one row per manager, with a null `child`.
    """
    endpoints = edges.selectExpr("stack(2, child, 1, parent, 2) AS (child, ties)")
    shared_flags = endpoints.groupBy("child").agg((F.sum("ties") > 1).alias("shared"))
    clients = join_lookup(edges, shared_flags, ["child"])
    clients = join_lookup(
        clients, costs.withColumnRenamed("account_id", "child"), ["child"]
    )
    return clients.groupBy(
        "parent", when(col("shared"), col("child")).alias("child")
    ).agg(
        count("*").alias("descendants"),
        count_if(col("cost") > 0).alias("spending_accounts"),
        F.sum("cost").alias("cost"),
    )


def roll_up_manager_spend(listing: DataFrame, search: DataFrame) -> DataFrame:
    """Roll up descendants and cost per manager. An account reached by multiple paths counts once.

    Only the manager subgraph is traversed; clients are joined in a single step afterwards.
    """
    edges = materialize(get_account_links(listing))
    managers = edges.select(col("parent").alias("child")).distinct()
    distances = compute_shortest_distances(
        join_lookup(edges, managers, ["child"], "left_semi")
    ).unionByName(
        managers.selectExpr("child AS ancestor", "child AS node", "0 AS distance")
    )
    client_costs = aggregate_client_costs(edges, aggregate_account_costs(search))
    descendant_costs = (
        join_lookup(
            client_costs,
            distances.toDF("manager_id", "parent", "distance"),
            ["parent"],
            "inner",
        )
        .filter("child IS DISTINCT FROM manager_id")
        .withColumn("folded_under", when(isnull("child"), col("parent")))
        .groupBy("manager_id", "folded_under", *client_costs.drop("parent").columns)
        .agg((F.min("distance") + 1).alias("distance"))
    )
    return (
        union_by_name([descendant_costs, managers.toDF("manager_id")])
        .groupBy("manager_id")
        .agg(
            total("descendants").alias("descendants"),
            total("spending_accounts").alias("spending_accounts"),
            coalesce(F.max("distance"), lit(0)).alias("levels"),
            total("cost", MONEY_TOTAL_TYPE).alias("cost"),
        )
    )


def manager_spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total search cost of each manager's descendants, at any depth."""
    feeds = Feeds(spark, data_dir)
    return roll_up_manager_spend(
        feeds["account_listing"], uncorrected_search_rows(feeds)
    )
