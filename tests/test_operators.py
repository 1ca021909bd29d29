"""Tests for the generic operators against pure-Python reference implementations."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import asc, desc

from adtally.operators.allocation import largest_remainder_split
from adtally.operators.graph import (
    connected_components,
    compute_shortest_distances,
    find_simple_paths,
)
from adtally.operators.joins import (
    HOT_KEY_ROWS_SETTING,
    hot_keys,
    join_skewed,
    join_lookup,
)
from adtally.operators.latest import get_latest_per_key
from adtally.operators.ordered import with_running_totals, with_previous_value
from adtally.operators.subtotals import subtotals
from tests.builders import collect_sorted_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    rows = [
        ("a", 1, "old", 5),
        ("a", 2, None, 6),
        (None, 4, "new", None),
        (None, 3, "old", 7),
    ]
    df = spark.createDataFrame(rows, "key string, seq int, name string, size int")
    latest_df = get_latest_per_key(df, ["key"], ["seq"])
    assert collect_sorted_rows(latest_df) == [(None, 4, "new", None), ("a", 2, None, 6)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_safe_joins_match_plain_join(spark, how):
    facts_df = spark.range(60).selectExpr(
        "id", "nullif(if(id < 30, 1, id DIV 10), 5) AS key"
    )
    lookup_df = spark.range(5).selectExpr("nullif(id, 4) AS key", "id * 7 AS value")
    columns = ("id", "key", "value")
    expected = collect_sorted_rows(facts_df.join(lookup_df, "key", how), *columns)
    assert (
        collect_sorted_rows(join_lookup(facts_df, lookup_df, ["key"], how)) == expected
    )
    hot_keys_df = spark.range(1, 5, 3).toDF("key")
    assert (
        collect_sorted_rows(
            join_skewed(facts_df, lookup_df, "key", hot_keys_df, how), *columns
        )
        == expected
    )


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="bigint but int"):
        join_lookup(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"])


def test_hot_keys_are_detected_by_sampling(spark, configure):
    configure({HOT_KEY_ROWS_SETTING: "2000"})
    key_expr = "CASE WHEN id < 30000 THEN -1 WHEN id < 40000 THEN -2 WHEN id < 80000 THEN id END AS key"
    assert collect_sorted_rows(
        hot_keys(spark.range(90_000).selectExpr(key_expr), "key")
    ) == [(-2,), (-1,)]
    configure({HOT_KEY_ROWS_SETTING: "3"})
    assert (
        hot_keys(spark.range(90_000).selectExpr("id DIV 3 AS key"), "key").count()
        == 30_000
    )


def make_skewed_rows(count: int) -> list[tuple]:
    rng = Random(1)
    groups = ["big"] * 6 + ["other", "small", None]
    return [
        (rng.choice(groups), position, rng.randint(-5, 9)) for position in range(count)
    ]


def test_running_totals_accumulate_across_partitions(spark, configure):
    configure(NO_COALESCE_CONF)
    rows = make_skewed_rows(400)
    df = spark.createDataFrame(rows, "name string, place int, amount int")
    result_df = with_running_totals(df, ["name"], [desc("place")], ["amount"])
    expected = [
        (
            position,
            sum(a for n, p, a in rows if n == name and p >= position),
            sum(a for n, _, a in rows if n == name),
        )
        for name, position, _ in rows
    ]
    assert (
        collect_sorted_rows(result_df, "place", "running_amount", "total_amount")
        == expected
    )
    assert result_df.dtypes[:3] == df.dtypes


@pytest.mark.parametrize("hot", [[], ["big"], ["big", "small", "absent"]])
def test_previous_values_are_correct_across_partitions(spark, configure, hot):
    configure(NO_COALESCE_CONF)
    rows = make_skewed_rows(400)
    last_positions = {name: position for name, position, _ in rows}
    previous_amounts, expected = {}, []
    for name, position, amount in rows:
        expected.append(
            (position, previous_amounts.get(name), position == last_positions[name])
        )
        previous_amounts[name] = amount
    df = spark.createDataFrame(rows, "name string, place int, amount int")
    hot_keys_df = spark.createDataFrame([(name,) for name in hot], "name string")
    result_df = with_previous_value(df, "name", ["place"], "amount", hot_keys_df)
    assert (
        collect_sorted_rows(result_df, "place", "previous_amount", "is_last")
        == expected
    )


def reference_allocation(amount: int, weights: list[int]) -> list[int]:
    weights = weights if any(weights) else [1] * len(weights)
    exact_shares = [Fraction(amount * weight, sum(weights)) for weight in weights]
    shares = [int(share) for share in exact_shares]
    by_remainder = sorted(
        range(len(weights)), key=lambda i: shares[i] - exact_shares[i]
    )
    for i in by_remainder[: amount - sum(shares)]:
        shares[i] += 1
    return shares


def test_largest_remainder_split(spark):
    rng = Random(2)
    sample_values = [0, 0, 1, 3, 10, 10**15 - 1]
    cases = [(10, [100, 300]), (5, [0, 0, 0])]
    for _ in range(80):
        cases.append(
            (rng.choice(sample_values), rng.choices(sample_values, k=rng.randint(1, 6)))
        )
    rows = [
        (case_id, part, weight, amount, None)
        for case_id, (amount, weights) in enumerate(cases)
        for part, weight in enumerate(weights)
    ]
    df = spark.createDataFrame(
        rows, "ad int, part int, weight long, known long, unknown long"
    )
    allocated_df = largest_remainder_split(
        df, ["ad"], "weight", ["known", "unknown"], asc("part")
    )
    expected = [
        (share, None) for case in cases for share in reference_allocation(*case)
    ]
    assert expected[:2] == [(3, None), (7, None)]
    assert [row[3:] for row in collect_sorted_rows(allocated_df)] == expected


def test_subtotals_distinguish_rolled_up_dimensions_from_nulls(spark):
    rows = [(1, "x", None, 2), (1, "x", "y", 3)]
    df = spark.createDataFrame(rows, "day int, a string, b string, n int")
    assert collect_sorted_rows(
        subtotals(df, "day", ["a", "b"], ["n"]), "rolled_up", "a", "b", "n"
    ) == [
        (1, "x", "all", 5),
        (2, "all", None, 2),
        (2, "all", "y", 3),
        (3, "all", "all", 5),
    ]


def make_random_cyclic_edges() -> set[tuple[str, str]]:
    rng = Random(3)
    return {(f"n{rng.randrange(40)}", f"n{rng.randrange(40)}") for _ in range(45)} | {
        ("n1", "n1"),
        ("n1", "n2"),
        ("n2", "n1"),
    }


def make_shuffled_chain_edges() -> set[tuple[str, str]]:
    nodes = ["n0", *(f"n{i}" for i in Random(4).sample(range(1, 40), 39))]
    return set(zip(nodes, nodes[1:], strict=False))


def reference_paths(edges: set[tuple[str, str]], path: list[str]) -> list[list[str]]:
    unvisited = [
        child for parent, child in edges if parent == path[-1] and child not in path
    ]
    return [
        path,
        *(
            extended
            for child in unvisited
            for extended in reference_paths(edges, [*path, child])
        ),
    ]


@pytest.mark.parametrize(
    "edges",
    [make_random_cyclic_edges(), make_shuffled_chain_edges()],
    ids=["tangle", "chain"],
)
class TestGraph:
    nodes = [f"n{i}" for i in range(42)]

    def frames(self, spark, edges, nodes):
        return (
            spark.createDataFrame([(node,) for node in nodes], "node string"),
            spark.createDataFrame(list(edges), "parent string, child string"),
        )

    def test_simple_paths(self, spark, edges):
        start_nodes = ["n0", "n1", "n41"]
        expected = sorted(
            path for start in start_nodes for path in reference_paths(edges, [start])
        )
        paths_df = find_simple_paths(*self.frames(spark, edges, start_nodes))
        assert sorted(row.nodes for row in paths_df.collect()) == expected

    def test_shortest_distances(self, spark, edges):
        path_lengths = defaultdict(list)
        for node in self.nodes:
            for path in reference_paths(edges, [node])[1:]:
                path_lengths[node, path[-1]].append(len(path) - 1)
        distances_df = compute_shortest_distances(self.frames(spark, edges, [])[1])
        assert collect_sorted_rows(distances_df) == sorted(
            (*pair, min(hops)) for pair, hops in path_lengths.items()
        )

    def test_connected_components(self, spark, edges):
        components = {node: {node} for node in self.nodes}
        for parent, child in edges:
            merged = components[parent] | components[child]
            components.update(dict.fromkeys(merged, merged))
        result_df = connected_components(*self.frames(spark, edges, self.nodes))
        assert collect_sorted_rows(result_df) == sorted(
            (node, min(members)) for node, members in components.items()
        )
