"""The search network's manager-client graph, built from its account listing.

The listing should be a tree, but contains accounts with multiple managers, cycles and disconnected
components. Account IDs are normalized by removing dashes before any comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    isnotnull,
    max_by,
    sort_array,
)

from adtally.accounts.managers import get_configured_managers, exclude_managers
from adtally.functions.codes import normalize_account_id
from adtally.operators.frames import with_constant_columns, union_by_name
from adtally.operators.graph import connected_components, find_simple_paths
from adtally.operators.joins import join_lookup
from adtally.operators.latest import get_latest_per_key
from adtally.sources.feeds import Feeds


def _normalize_account_ids(listing: DataFrame) -> DataFrame:
    id_columns = ("account_id", "manager_id")
    return listing.withColumns(
        {name: normalize_account_id(col(name)) for name in id_columns}
    )


def get_latest_accounts(listing: DataFrame) -> DataFrame:
    """Return each listed account with its most recently fetched name."""
    accounts = _normalize_account_ids(listing).select("account_id", "name", "seq")
    return get_latest_per_key(accounts, ["account_id"], ["seq"]).drop("seq")


def get_account_links(listing: DataFrame) -> DataFrame:
    """Return the distinct edges from a manager (`parent`) to a client (`child`)."""
    edges = _normalize_account_ids(listing).selectExpr(
        "manager_id AS parent", "account_id AS child"
    )
    return edges.filter(isnotnull("parent")).distinct()


def _add_configured_flag(accounts: DataFrame, listing: DataFrame) -> DataFrame:
    managers = with_constant_columns(
        get_configured_managers(listing).toDF("account_id"), configured=True
    )
    return join_lookup(accounts, managers, ["account_id"]).fillna({"configured": False})


def get_accounts_to_fetch(listing: DataFrame) -> DataFrame:
    """Return the accounts whose reports must be fetched through each configured manager."""
    accounts = _normalize_account_ids(listing).select(
        "mcc", "account_id", "name", "seq"
    )
    clients = exclude_managers(accounts, get_configured_managers(listing))
    return get_latest_per_key(clients, ["mcc", "account_id"], ["seq"]).drop("seq")


def build_adjacency_list(listing: DataFrame) -> DataFrame:
    """Return each account ID with its name and sorted arrays of its direct managers and clients.

    A single row holds all of a manager's clients, which is convenient for browsing. Jobs should
    use `get_account_links`, which avoids these large rows.
    """
    edges = get_account_links(listing)
    accounts_and_edges = union_by_name(
        [
            with_constant_columns(get_latest_accounts(listing), listed=True),
            edges.withColumnRenamed("child", "account_id"),
            edges.withColumnRenamed("parent", "account_id"),
        ]
    )
    return accounts_and_edges.groupBy("account_id").agg(
        F.max("name").alias("name"),
        (count("listed") > 0).alias("listed"),
        sort_array(collect_list("parent")).alias("parents"),
        sort_array(collect_list("child")).alias("children"),
    )


def find_root_accounts(listing: DataFrame) -> DataFrame:
    """Return the listed accounts that have no manager in any row, with their latest names."""
    grouped_accounts = _normalize_account_ids(listing).groupBy("account_id")
    return (
        grouped_accounts.agg(
            max_by("name", "seq").alias("name"), count("manager_id").alias("links")
        )
        .filter("links = 0")
        .drop("links")
    )


def summarize_root_accounts(listing: DataFrame) -> DataFrame:
    """Return each root account with its direct client count and a configured-manager flag."""
    client_counts = (
        get_account_links(listing)
        .groupBy("parent")
        .count()
        .toDF("account_id", "direct_clients")
    )
    roots = join_lookup(
        find_root_accounts(listing), client_counts, ["account_id"]
    ).fillna({"direct_clients": 0})
    return _add_configured_flag(roots, listing)


def flatten_tree(listing: DataFrame) -> DataFrame:
    """Return one row per path from a root to an account. Traversal stops at cycles."""
    paths = find_simple_paths(
        find_root_accounts(listing).selectExpr("account_id AS node"),
        get_account_links(listing),
    )
    named_paths = join_lookup(
        paths.toDF("account_id", "nodes"), get_latest_accounts(listing), ["account_id"]
    )
    return named_paths.selectExpr(
        "array_join(nodes, '/') AS path",
        "nodes[0] AS root_id",
        "account_id",
        "name",
        "size(nodes) - 1 AS depth",
    )


def find_account_components(listing: DataFrame) -> DataFrame:
    """Return each account's connected component and whether it contains a configured manager.

    Reports are never fetched for components where `connected` is false.
    """
    nodes = _normalize_account_ids(listing).selectExpr(
        "explode(array(account_id, manager_id)) AS node"
    )
    components = connected_components(
        nodes.dropna().distinct(), get_account_links(listing)
    )
    members = components.toDF("account_id", "group_id")
    component_stats = (
        _add_configured_flag(members, listing)
        .groupBy("group_id")
        .agg(count("*").alias("group_size"), bool_or("configured").alias("connected"))
    )
    return join_lookup(members, component_stats, ["group_id"])


def report_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts to fetch reports for, per configured manager."""
    return get_accounts_to_fetch(Feeds(spark, data_dir)["account_listing"])


def account_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search account's latest name, direct managers and direct clients."""
    return build_adjacency_list(Feeds(spark, data_dir)["account_listing"])


def root_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search accounts that have no manager."""
    return summarize_root_accounts(Feeds(spark, data_dir)["account_listing"])


def flatten_account_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the manager hierarchy into a table of root, depth and path."""
    return flatten_tree(Feeds(spark, data_dir)["account_listing"])


def account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the search account graph."""
    return find_account_components(Feeds(spark, data_dir)["account_listing"])
