"""Test sketches and Markov attribution against exact counts and brute-force results."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pytest

from adtally import Feeds
from adtally.events import audience, markov
from adtally.operators.joins import HOT_KEY_ROWS_SETTING
from tests.builders import (
    march_timestamp,
    make_catalog_ad,
    make_event,
    collect_sorted_rows,
)


@pytest.fixture(params=["sample", "messy"])
def folder(request, data_root, messy_dir) -> str:
    return str(data_root / "sf0.01") if request.param == "sample" else messy_dir


@pytest.fixture
def events(folder) -> pd.DataFrame:
    """Return events deduplicated by event_id and left-joined to the ad catalog."""
    unique_events = pd.read_parquet(f"{folder}/ad_events.parquet").drop_duplicates(
        "event_id"
    )
    catalog = pd.read_parquet(f"{folder}/ad_catalog.parquet")
    return unique_events.merge(catalog, how="left", on="ad_id").assign(
        day=lambda df: df.ts.dt.date
    )


def close(estimate: int, truth: int, scale: int | None = None) -> bool:
    return abs(estimate - truth) <= max(2, 0.05 * (scale or truth))


def test_rolling_reach(spark, folder, events):
    impressions = events[events.event_type == "impression"].dropna(
        subset=["user_id", "campaign_id"]
    )
    users_by_campaign_day = (
        impressions.groupby(["campaign_id", "day"]).user_id.agg(list).to_dict()
    )
    rows = audience.approx_rolling_reach(spark, folder).collect()
    impression_counts = sorted(
        (*key, len(users)) for key, users in users_by_campaign_day.items()
    )
    assert sorted(row[:3] for row in rows) == impression_counts
    for row in rows:
        for window_days in audience.REACH_WINDOWS:
            window_keys = [
                (row.campaign_id, row.stats_day - timedelta(lag))
                for lag in range(window_days)
            ]
            exact_reach = len(
                {
                    user
                    for key in window_keys
                    for user in users_by_campaign_day.get(key, [])
                }
            )
            assert close(row[f"reach_{window_days}d"], exact_reach)


def test_audience_overlap(spark, folder, events):
    impressions = events[events.event_type == "impression"].dropna(
        subset=["user_id", "media_source"]
    )
    users_by_source = impressions.groupby("media_source").user_id.agg(set).to_dict()
    rows = collect_sorted_rows(audience.approx_audience_overlap(spark, folder))
    assert [row[:2] for row in rows] == list(combinations(sorted(users_by_source), 2))
    for source_a, source_b, reach_a, reach_b, union_reach, intersection_reach in rows:
        a = users_by_source[source_a]
        b = users_by_source[source_b]
        assert (
            close(reach_a, len(a))
            and close(reach_b, len(b))
            and close(union_reach, len(a | b))
        )
        assert close(intersection_reach, len(a & b), scale=len(a | b))


def test_sketches_stay_accurate_at_high_cardinality(spark, make_feeds):
    ads = [make_catalog_ad(name, "c", media_source=name) for name in "ab"]
    catalog_df = make_feeds(ad_catalog=ads)["ad_catalog"]
    impressions_df = spark.range(500_000).selectExpr(
        "id AS event_id",
        "'impression' AS event_type",
        "if(id < 300000, 'a', 'b') AS ad_id",
        "if(id < 300000, id, id - 50000) AS user_id",
        "timestamp_seconds(if(id < 300000, 0, 86400)) AS ts",
    )
    (overlap,) = audience.estimate_audience_overlap(
        impressions_df, catalog_df
    ).collect()
    assert all(map(close, overlap[2:5], (300_000, 200_000, 450_000)))
    assert close(overlap.reach_both, 50_000, scale=450_000)
    second_day = collect_sorted_rows(
        audience.estimate_rolling_reach(impressions_df, catalog_df)
    )[-1]
    assert all(map(close, second_day[3:], (200_000, 450_000, 450_000)))


def test_cost_quantiles(spark, folder, events):
    priced_events = events[events.event_type.isin(["impression", "click"])]
    priced_events = priced_events.dropna(subset=["cost_micros", "network"]).fillna(
        {"country": ""}
    )
    cost_groups = priced_events.groupby(
        ["network", "country", "event_type"]
    ).cost_micros
    rows = audience.approx_cost_quantiles(spark, folder).collect()
    assert len(rows) == cost_groups.ngroups
    for row in rows:
        costs = cost_groups.get_group((row.network, row.country or "", row.event_type))
        assert row.priced_events == len(costs)
        for column, quantile in audience.QUANTILES.items():
            assert (costs == row[column]).any()
            assert (costs < row[column]).sum() <= (quantile + 0.005) * len(costs) + 1
            assert (costs <= row[column]).sum() >= (quantile - 0.005) * len(costs) - 1


def test_heavy_clickers(spark, folder, events):
    click_counts = events[events.event_type == "click"].user_id.value_counts()
    heavy_clickers = click_counts[
        click_counts >= audience.HEAVY_CLICK_SHARE * click_counts.sum()
    ]
    expected = sorted(
        (user, count, click_counts.sum()) for user, count in heavy_clickers.items()
    )
    assert (
        collect_sorted_rows(audience.approx_heavy_clickers(spark, folder))
        == expected
        != []
    )


def reference_transition_counts(events: pd.DataFrame) -> dict[object, Counter]:
    """Count transitions, with None as the start state and True/False as the install outcome."""
    transition_counts = defaultdict(Counter)
    install_times = (
        events[events.event_type == "install"].groupby("user_id").ts.min().to_dict()
    )
    touches = events[events.event_type.isin(["impression", "click"])].dropna(
        subset=["channel"]
    )
    for user, user_touches in touches.sort_values(["ts", "event_id"]).groupby(
        "user_id"
    ):
        path = (
            user_touches[user_touches.ts <= install_times[user]]
            if user in install_times
            else user_touches
        )
        if len(path):
            for source, target in pairwise(
                [None, *path.channel, user in install_times]
            ):
                transition_counts[source][target] += 1
    return transition_counts


def compute_install_probability(
    counts: dict[object, Counter], removed_channel: str | None = None
) -> float:
    states = [
        None,
        *(state for state in counts if state not in (None, removed_channel)),
    ]
    transition_matrix = np.array(
        [[counts[a][b] / counts[a].total() for b in [*states, True]] for a in states]
    )
    return np.linalg.solve(
        np.eye(len(states)) - transition_matrix[:, :-1], transition_matrix[:, -1]
    )[0]


@pytest.mark.parametrize("large", [False, True], ids=["plain", "hot users"])
def test_removal_effects_match_brute_force(spark, configure, folder, events, large):
    if large:
        configure(
            {
                HOT_KEY_ROWS_SETTING: "100",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
            }
        )
    transition_counts = reference_transition_counts(events)
    channels = [state for state in transition_counts if state is not None]
    baseline = compute_install_probability(transition_counts)
    effects = {
        c: 1 - compute_install_probability(transition_counts, c) / baseline
        for c in channels
    }
    installs_per_effect = sum(
        targets[True] for targets in transition_counts.values()
    ) / sum(effects.values())

    transitions_df = markov.count_transitions(Feeds(spark, folder)["ad_events"])
    actual_df = markov.compute_removal_effects(transitions_df)
    assert {channel: metrics for channel, *metrics in actual_df.collect()} == {
        c: pytest.approx(
            [
                transition_counts[c].total(),
                effects[c],
                effects[c] * installs_per_effect,
            ],
            abs=1e-9,
        )
        for c in channels
    }


@pytest.mark.parametrize("hot_rows", ["100000", "100"], ids=["plain", "hot users"])
def test_transition_partition_count_scales_with_input_size(
    make_feeds, configure, capsys, hot_rows
):
    configure({"spark.adtally.taskBytes": "1280", HOT_KEY_ROWS_SETTING: hot_rows})
    clicks = [
        make_event(
            n,
            "click",
            march_timestamp(1, seconds=n),
            max(n // 2, 99),
            channel="ab"[n % 2],
        )
        for n in range(400)
    ]
    transitions_df = markov.count_transitions(
        make_feeds(ad_events=clicks + clicks[::4])["ad_events"]
    )
    transitions_df.explain()
    shuffle_pattern = (
        r"Exchange hashpartitioning\((?:user|event)_id.*, (\d+)\), REPARTITION_BY_NUM"
    )
    assert set(re.findall(shuffle_pattern, capsys.readouterr().out)) == {"25"}
    assert collect_sorted_rows(transitions_df) == [
        ("channel:a", "channel:b", 200),
        ("channel:b", "channel:a", 99),
        ("channel:b", "lost", 101),
        ("start", "channel:a", 101),
    ]


def test_removal_effects_are_zero_without_installs(spark, make_feeds):
    feeds = make_feeds(
        ad_events=[make_event(1, "click", march_timestamp(1), 7, channel="feed")]
    )
    assert collect_sorted_rows(
        markov.markov_channel_attribution(spark, feeds.folder)
    ) == [("feed", 1, 0, 0)]
