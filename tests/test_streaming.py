"""Tests for streaming jobs with out-of-order data, restarts and replayed batches."""

from __future__ import annotations

from itertools import count
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from adtally import ALL_DAYS
from adtally.plans.retention import refresh_retention
from adtally.plans.search import load_search, extract_manager_accounts
from adtally.plans.social import load_social
from adtally.schemas import DOWNLOAD
from adtally.settings import REPORTING_PERIOD
from adtally.storage.scratch import scratch_path, tracked_steps
from adtally.streaming import journal
from adtally.streaming.backfill import backfill
from adtally.streaming.delivery import (
    BudgetAlerts,
    CampaignHours,
    find_budget_crossings,
)
from adtally.streaming.downloads import RetentionRestatements, UnifiedRefresh
from adtally.streaming.job import read_landing_stream
from adtally.streaming.networks import SearchFiles, SocialUpserts
from adtally.streaming.users import ClickMatches, CohortCurves
from tests.builders import (
    march_timestamp,
    make_catalog_ad,
    make_download,
    make_event,
    installs,
    march_date,
    collect_sorted_rows,
    make_search_file,
    write_feed,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes any rows to one landing file and runs a job on pending input."""
    file_ids = count()

    def run(job, rows=()) -> None:
        if rows:
            write_feed(
                tmp_path / "landing" / f"{next(file_ids)}.parquet", job.feed, rows
            )
        job.start(
            read_landing_stream(spark, job.feed, str(tmp_path / "landing"))
        ).awaitTermination()

    return run


def social(warehouse, feeds):
    job = SocialUpserts(warehouse, feeds, REPORTING_PERIOD)
    return job, {"social_daily_load": warehouse.social_ads}


def search(warehouse, feeds):
    job = SearchFiles(
        warehouse, feeds, extract_manager_accounts(feeds["search_report_lines"])
    )
    return job, {
        "search_daily_load": warehouse.search_campaigns,
        "search_conversions_load": warehouse.search_conversions,
    }


def retention(warehouse, _):
    return RetentionRestatements(warehouse), {"retention_refresh": warehouse.retention}


def unified(warehouse, feeds):
    load_search(feeds, warehouse)
    load_social(feeds, warehouse, REPORTING_PERIOD)
    job = UnifiedRefresh(warehouse, feeds["account_codes"])
    job.refresh(ALL_DAYS)
    return job, {
        "unified_ad_performance": warehouse.unified_ads,
        "attribution_ads_load": warehouse.attribution_ads,
    }


def hours(warehouse, feeds):
    job = CampaignHours(warehouse, feeds["ad_catalog"])
    return job, {job.name: job.table}


def alerts(warehouse, feeds):
    job = BudgetAlerts(warehouse, feeds["ad_catalog"])
    return job, {job.name: job.table}


def matches(warehouse, _):
    job = ClickMatches(warehouse)
    return job, {job.name: job.table}


def curves(warehouse, _):
    job = CohortCurves(warehouse)
    return job, {job.name: job.table}


SETUPS = [social, search, retention, unified, hours, alerts, matches, curves]


def test_interrupted_backfill_can_be_restarted(make_feeds, warehouse, stop_at_write):
    rows = [
        row
        for day in (1, 2, 3)
        for row in make_download(day + 1, day, day, installs(day, day))
    ]
    job = RetentionRestatements(warehouse)
    archive_df = make_feeds(retention_reports=rows)[job.feed]
    stop_at_write("retention")
    with pytest.raises(StreamingQueryException, match="Stopped"):
        backfill(job, archive_df)
    for _ in range(2):
        backfill(job, archive_df)
        assert collect_sorted_rows(warehouse.retention.read(), "installs") == [
            (1,),
            (2,),
            (3,),
        ]
    assert collect_sorted_rows(warehouse.retention.read(), "part") == [
        (job.part_name(n),) for n in range(3)
    ]


def test_backfill_scans_archive_twice_regardless_of_batch_count(
    spark, make_feeds, warehouse
):
    job = RetentionRestatements(warehouse)
    rows = make_download(2, 1, 1, installs(1, 1)) + make_download(
        9, 2, 2, installs(2, 2)
    )
    archive_df = make_feeds(retention_reports=rows)[job.feed]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    backfill(job, archive_df.mapInArrow(count_rows, archive_df.schema), batches=6)
    assert collect_sorted_rows(warehouse.retention.read(), "installs") == [(1,), (2,)]
    # One scan to find the arrival time range, and one to write the landing files.
    assert rows_read.value == 2 * len(rows)


def test_stale_download_does_not_overwrite_newer_empty_download(warehouse, deliver):
    job = RetentionRestatements(warehouse)
    deliver(job, make_download(9, 1, 1))
    deliver(job, make_download(8, 1, 2, installs(1, 5), installs(2, 6)))
    assert collect_sorted_rows(warehouse.retention.read(), "stats_day", "installs") == [
        (march_date(2), 6)
    ]


def test_batch_rewrites_only_affected_day_partitions(make_feeds, warehouse, deliver):
    lines = [f"{march_date(day)},c,name,enabled,Shop,1,1,1,1" for day in (1, 2)]
    feeds = make_feeds(
        search_report_lines=make_search_file("20240301/mcc_9/1.csv", *lines)
    )
    job, _ = unified(warehouse, feeds)
    unaffected_files = warehouse.unified_ads.read({march_date(2)}).inputFiles()

    deliver(job, make_download(5, 1, 1, installs(1, 5, campaign_id="c")))
    assert collect_sorted_rows(warehouse.unified_ads.read(), "af_install") == [
        (None,),
        (5,),
    ]
    deliver(job, make_download(6, 1, 1, installs(1, 5, campaign_id="another")))
    assert collect_sorted_rows(warehouse.unified_ads.read(), "af_install") == [
        (None,),
        (None,),
    ]
    assert warehouse.unified_ads.read({march_date(2)}).inputFiles() == unaffected_files


def test_search_file_redelivery_is_idempotent(make_feeds, warehouse, deliver):
    lines = make_search_file(
        "20240301/mcc_9/1.csv", *["2024-03-01,c,name,enabled,Shop,1,1,1,1"] * 2
    )
    job, _ = search(warehouse, make_feeds(search_report_lines=lines))
    deliver(job, lines)
    deliver(job, lines)
    assert warehouse.search_campaigns.read().count() == 2


def test_late_charge_moves_budget_alert_earlier(make_feeds, warehouse, deliver):
    job, _ = alerts(
        warehouse, make_feeds(ad_catalog=[make_catalog_ad("ad", "c", budget=100)])
    )

    def make_charge(hour: int) -> dict:
        return make_event(
            hour, "click", march_timestamp(1, hour), None, ad_id="ad", cost_micros=50
        )

    deliver(job, [make_charge(10), make_charge(12)])
    assert collect_sorted_rows(
        job.table.read(), "alert_event_id", "day_cost_micros"
    ) == [(12, 100)]
    deliver(job, [make_charge(8), make_charge(12)])
    assert collect_sorted_rows(
        job.table.read(), "alert_event_id", "day_cost_micros"
    ) == [(10, 150)]


def test_charge_burst_is_split_across_tasks_and_leaves_no_scratch_files(
    spark, make_feeds, warehouse, deliver, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    job, _ = alerts(
        warehouse, make_feeds(ad_catalog=[make_catalog_ad("ad", "c", budget=601)])
    )
    scratch_dir = Path(scratch_path(spark, "any")).parent
    paths_before = set(scratch_dir.iterdir())
    deliver(
        job,
        [
            make_event(n, "click", march_timestamp(1), None, ad_id="ad", cost_micros=2)
            for n in range(400)
        ],
    )
    assert collect_sorted_rows(
        job.table.read(), "alert_event_id", "day_cost_micros"
    ) == [(300, 800)]
    assert set(scratch_dir.iterdir()) == paths_before

    with tracked_steps() as steps:
        find_budget_crossings(job.minutes.read(), job.charges.read())
    assert max(collect_sorted_rows(steps[-1].groupBy("_block").count(), "count")) < (
        100,
    )


def test_late_install_moves_user_to_earlier_cohort(warehouse, deliver):
    job = CohortCurves(warehouse)

    def collect_retained_rows() -> list[tuple]:
        return collect_sorted_rows(
            job.table.read().filter("retained > 0"), "cohort_day", "age", "cohort_size"
        )

    deliver(
        job,
        [
            make_event(1, "session", march_timestamp(6), 7),
            make_event(2, "session", march_timestamp(3), 7),
        ],
    )
    deliver(job, [make_event(3, "install", march_timestamp(5), 7)])
    assert collect_retained_rows() == [(march_date(5), 1, 1)]
    deliver(job, [make_event(4, "impression", march_timestamp(1), 7)])
    deliver(job, [make_event(5, "install", march_timestamp(2), 7)])
    assert collect_retained_rows() == [(march_date(2), 1, 1), (march_date(2), 4, 1)]
    assert job.table.read().count() == 30


def test_very_late_events_are_counted_and_journal_file_count_is_bounded(
    make_feeds, warehouse, deliver, monkeypatch
):
    monkeypatch.setattr(journal, "LANES", 2)
    job, _ = hours(warehouse, make_feeds())
    for batch_id in range(5):
        day_by_event_id = {batch_id: 10, 0: 10, 99: -300} if batch_id else {0: 10}
        deliver(
            job,
            [
                make_event(n, "click", march_timestamp(day), None, ad_id="ad")
                for n, day in day_by_event_id.items()
            ],
        )
    assert collect_sorted_rows(job.table.read(), "stats_day", "clicks") == [
        (march_date(-300), 1),
        (march_date(10), 5),
    ]
    assert len(job.events.read({march_date(10)}).inputFiles()) == 2


@pytest.mark.parametrize("setup", [matches, curves])
def test_state_is_updated_only_for_users_in_batch(spark, warehouse, tmp_path, setup):
    job, _ = setup(warehouse, None)
    for user in range(3):
        rows = [
            make_event(2 * user, "click", march_timestamp(1), user),
            make_event(2 * user + 1, "install", march_timestamp(2), user),
        ]
        write_feed(tmp_path / "landing" / f"{user}.parquet", job.feed, rows)
    query = job.start(
        read_landing_stream(
            spark, job.feed, str(tmp_path / "landing"), files_per_batch=1
        )
    )
    query.awaitTermination()
    rows_updated = [
        sum(op.numRowsUpdated for op in progress.stateOperators)
        for progress in query.recentProgress
    ]
    assert rows_updated == [rows_updated[0]] * 3 and rows_updated[0] > 0


def test_batch_and_streaming_writes_can_interleave_on_same_table(
    make_feeds, warehouse, deliver
):
    job = RetentionRestatements(warehouse)

    def run_batch_load(rows: list[dict]) -> None:
        refresh_retention(make_feeds(retention_reports=rows), warehouse, ALL_DAYS)

    stream_rows, batch_rows = (
        make_download(
            9, day, day, installs(day, 9), installs(day, 9), installs(day, "N/A")
        )
        for day in (1, 2)
    )
    stale_rows = make_download(8, 1, 2, installs(1, 1), installs(2, 1))
    deliver(job, stream_rows[:1])
    run_batch_load(batch_rows + stale_rows)
    deliver(job, stream_rows[1:] + stale_rows + batch_rows)
    for _ in range(2):
        stored = collect_sorted_rows(
            warehouse.retention.read(), "stats_day", "installs"
        )
        assert stored == [(march_date(1), 9)] * 2 + [(march_date(2), 9)] * 2
        assert warehouse.quarantine(job.feed).read().count() == 2
        run_batch_load(stream_rows)
