"""Compare every job expressible in SQL against its reference query run in DuckDB."""

from __future__ import annotations

import pytest

from adtally.definitions import load_sql_definition
from adtally.jobs import discover_jobs
from adtally.operators.joins import HOT_KEY_ROWS_SETTING
from tests.compare import assert_same_rows, run_sql

JOBS = discover_jobs()

# Jobs that compute an existing result in a different way, mapped to that result's SQL definition.
EQUIVALENT_JOBS = {
    "daily_run_with_restart": "control_totals",
    "story_tsv_exchange": "story_daily_load",
    "stream_social_upsert": "social_daily_load",
    "stream_search_files": "search_daily_load",
    "stream_retention_restate": "retention_refresh",
    "stream_unified_refresh": "unified_ad_performance",
    "stream_campaign_hours": "campaign_hours",
    "stream_click_install_match": "click_matches",
    "stream_budget_alerts": "budget_alerts",
    "stream_cohort_retention": "cohort_curves",
}

# Estimates and models are tested separately against error bounds and brute-force results.
JOBS_WITHOUT_REFERENCE_SQL = [
    "ad_segments",
    "approx_audience_overlap",
    "approx_cost_quantiles",
    "approx_heavy_clickers",
    "approx_rolling_reach",
    "budget_reallocation",
    "install_nowcast",
    "markov_channel_attribution",
    "media_mix_model",
    "return_propensity",
]
JOBS_WITH_REFERENCE_SQL = [
    name for name in JOBS if name not in JOBS_WITHOUT_REFERENCE_SQL
]

# Force the code paths used for large, skewed data, with a session time zone far from UTC.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Asia/Kolkata",
    HOT_KEY_ROWS_SETTING: "100",
}


def assert_job_matches_reference(
    spark, job_name: str, feeds_dir: str, require_rows: bool = False
) -> None:
    expected = run_sql(
        feeds_dir, load_sql_definition(EQUIVALENT_JOBS.get(job_name, job_name))
    )
    assert expected.num_rows > 0 or not require_rows
    assert_same_rows(JOBS[job_name](spark, feeds_dir), expected)


@pytest.mark.parametrize("name", JOBS_WITHOUT_REFERENCE_SQL)
def test_estimation_jobs_return_no_rows_for_empty_feeds(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
