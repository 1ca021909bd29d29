"""Tests for loads on hand-written feeds: business rules, date ranges, reruns and interruptions."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import pytest

from adtally import ALL_DAYS, DayRange, Feeds
from adtally.accounts.managers import create_managers_df
from adtally.audits.lookups import require_unique_lookups
from adtally.audits.validation import FEED_VALIDATORS, validate_feeds
from adtally.days import yesterday
from adtally.plans.attribution import load_attribution, merge_install_rollups
from adtally.plans.daily import DailyRun
from adtally.plans.retention import load_retention, rebuild_subtotals, refresh_retention
from adtally.plans.search import load_search, search_rows
from adtally.plans.social import load_social
from adtally.plans.story import load_story
from adtally.plans.unified import build_unified
from tests.builders import (
    make_campaign_list,
    make_campaign_stats,
    make_download,
    make_insight,
    installs,
    march_date,
    on_roster,
    collect_sorted_rows,
    make_search_file,
    make_story_error,
    make_story_response,
)
from tests.conftest import Stopped


def days(first: int, last: int) -> DayRange:
    return DayRange(march_date(first), march_date(last))


def installs_by_day(table) -> list[tuple]:
    rows = collect_sorted_rows(table.read(), "stats_day", "platform", "installs")
    return [(day.day, int(platform), count) for day, platform, count in rows]


def read_quarantine_verdicts(warehouse, feed: str) -> list[str]:
    return [
        verdict
        for (verdict,) in collect_sorted_rows(
            warehouse.quarantine(feed).read(), "verdict"
        )
    ]


def campaign_line(day: int, campaign: str, cost: str = "1500000") -> str:
    return f"{march_date(day)},{campaign},a-b-UK-c,enabled,Shop,9000000,100,7,{cost}"


def conversion_line(campaign: str, count: str, name: str) -> str:
    return f"{march_date(1)},{campaign},a-b-UK-c,enabled,Shop,{count},{name}"


def make_duplicate_reports(paths: list[str], *lines: str) -> list[dict]:
    return [
        line for path in paths for line in make_search_file(f"20240301/{path}", *lines)
    ]


class TestProviderReports:
    def test_download_replaces_only_its_platform_and_days(self, make_feeds, warehouse):
        five_days = [installs(day, 1) for day in range(1, 6)]
        initial_rows = make_download(6, 1, 5, *five_days) + make_download(
            6, 3, 3, installs(3, 1), platform="ios"
        )
        load_attribution(make_feeds(attribution_reports=initial_rows), warehouse)
        updated_feeds = make_feeds(
            attribution_reports=make_download(7, 2, 4, installs(2, 9), installs(2, 9))
        )
        for _ in range(2):
            load_attribution(updated_feeds, warehouse)
            stored = installs_by_day(warehouse.attribution_ads)
            assert stored == [(1, 0, 1), (2, 0, 9), (2, 0, 9), (3, 1, 1), (5, 0, 1)]

    def test_date_range_limits_replaced_days(self, make_feeds, warehouse):
        initial_rows = make_download(6, 1, 2, installs(1, 1), installs(2, 1))
        load_attribution(make_feeds(attribution_reports=initial_rows), warehouse)
        updated_feeds = make_feeds(
            attribution_reports=make_download(7, 1, 2, installs(1, 9))
        )
        load_attribution(updated_feeds, warehouse, days(2, 2))
        assert installs_by_day(warehouse.attribution_ads) == [(1, 0, 1)]

    def test_empty_download_clears_retention_but_not_ads(self, make_feeds, warehouse):
        for rows in (make_download(6, 1, 1, installs(1, 4)), make_download(7, 1, 1)):
            feeds = make_feeds(attribution_reports=rows, retention_reports=rows)
            load_attribution(feeds, warehouse)
            load_retention(feeds, warehouse)
        assert installs_by_day(warehouse.attribution_ads) == [(1, 0, 4)]
        assert installs_by_day(warehouse.retention) == []

    def test_late_arriving_download_does_not_overwrite_newer_data(
        self, make_feeds, warehouse
    ):
        newer = make_download(9, 1, 2, installs(1, 9))
        older = make_download(8, 1, 3, installs(1, 1), installs(2, 1), installs(3, 1))
        for rows in (newer, older, older):
            load_attribution(make_feeds(attribution_reports=rows), warehouse)
        assert installs_by_day(warehouse.attribution_ads) == [(1, 0, 9), (3, 0, 1)]
        assert warehouse.applied_fetches("attribution_reports").read().count() == 3

    def test_platforms_that_share_a_code_do_not_replace_each_other(
        self, make_feeds, warehouse
    ):
        loads = [("web", 6, 4, [4]), ("tv", 7, 5, [4, 5]), ("web", 8, 6, [5, 6])]
        for platform, fetch_day, count, expected_counts in loads:
            rows = make_download(fetch_day, 1, 1, installs(1, count), platform=platform)
            load_attribution(make_feeds(attribution_reports=rows), warehouse)
            assert installs_by_day(warehouse.attribution_ads) == [
                (1, 2, n) for n in expected_counts
            ]

    def test_downloads_with_same_timestamp_are_both_kept_across_loads(
        self, make_feeds, warehouse
    ):
        first = make_download(6, 1, 2, installs(2, 4))
        second = make_download(6, 2, 3, installs(2, 5))
        for rows in (first, second, first):
            load_retention(make_feeds(retention_reports=rows), warehouse)
        assert installs_by_day(warehouse.retention) == [(2, 0, 4), (2, 0, 5)]

    def test_invalid_rows_are_quarantined_until_feed_is_corrected(
        self, make_feeds, warehouse
    ):
        lines = [installs(1, "N/A"), installs(9, 1), {"install_time": "pending"}, {}]
        for _ in range(2):
            load_attribution(
                make_feeds(attribution_reports=make_download(6, 1, 1, *lines)),
                warehouse,
            )
            verdicts = read_quarantine_verdicts(warehouse, "attribution_reports")
            assert verdicts == ["bad_day", "bad_number", "empty", "out_of_range"]
        corrected_feeds = make_feeds(
            attribution_reports=make_download(6, 1, 1, installs(1, 1))
        )
        load_attribution(corrected_feeds, warehouse)
        assert read_quarantine_verdicts(warehouse, "attribution_reports") == []

    def test_rollup_upsert_replaces_matched_keys_and_keeps_unmatched(
        self, make_feeds, warehouse
    ):
        initial_lines = [
            installs(1, 2, ad_id="a"),
            installs(1, 3, ad_id="gone"),
            installs(1, 4),
        ]
        for lines in (initial_lines, [installs(1, "", ad_id="a"), installs(1, 6)]):
            load_attribution(
                make_feeds(attribution_reports=make_download(6, 1, 1, *lines)),
                warehouse,
            )
            merge_install_rollups(warehouse)
        stored = collect_sorted_rows(
            warehouse.install_rollup("ad").read(), "ad_id", "af_install"
        )
        assert stored == [(None, 6), ("a", None), ("gone", 3)]


class TestRetentionSubtotals:
    lines = [
        installs(1, 5, country="US", media_source="net"),
        installs(1, 2, media_source="net"),
        installs(1, 99, country="all", media_source="net"),
    ]

    def test_row_with_null_dimension_is_kept_but_excluded_from_subtotals(
        self, make_feeds, warehouse
    ):
        feeds = make_feeds(retention_reports=make_download(6, 1, 1, *self.lines))
        for _ in range(2):
            refresh_retention(feeds, warehouse, days(1, 1))
            stored = collect_sorted_rows(
                warehouse.retention.read(), "is_subtotal", "installs"
            )
            assert stored == [(False, 2), (False, 5), *[(True, 5)] * 7]

    def test_clearing_a_day_deletes_its_subtotals(self, make_feeds, warehouse):
        for rows in (make_download(6, 1, 1, *self.lines), make_download(7, 1, 1)):
            refresh_retention(make_feeds(retention_reports=rows), warehouse, days(1, 1))
        assert warehouse.retention.read().isEmpty()

    def test_reload_does_not_carry_over_subtotals_as_detail_rows(
        self, make_feeds, warehouse
    ):
        feeds = make_feeds(retention_reports=make_download(6, 1, 1, self.lines[0]))
        refresh_retention(feeds, warehouse, days(1, 1))
        load_retention(feeds, warehouse)
        stored_df = warehouse.retention.read().filter("platform != 'all'")
        assert collect_sorted_rows(stored_df, "platform", "country") == [("0", "US")]

    def test_subtotal_rebuild_never_rewrites_detail_files(
        self, make_feeds, warehouse, stop_at_write
    ):
        def list_detail_files() -> set[str]:
            return {
                f
                for f in warehouse.retention.read().inputFiles()
                if "is_subtotal=false" in f
            }

        load_retention(
            make_feeds(retention_reports=make_download(6, 1, 1, *self.lines)), warehouse
        )
        files_before = list_detail_files()
        stop_at_write("retention")
        with pytest.raises(Stopped):
            rebuild_subtotals(warehouse, days(1, 1))
        rebuild_subtotals(warehouse, days(1, 1))
        assert list_detail_files() == files_before != set()
        assert (
            collect_sorted_rows(
                warehouse.retention.read().filter("is_subtotal"), "installs"
            )
            == [(5,)] * 7
        )

    def test_default_range_looks_back_thirty_days(self, make_feeds, warehouse):
        oldest_day = (yesterday() - timedelta(days=30) - march_date(0)).days
        lines = [installs(oldest_day - 1, 1), installs(oldest_day, 2)]
        rows = make_download(oldest_day + 2, oldest_day - 1, oldest_day, *lines)
        refresh_retention(make_feeds(retention_reports=rows), warehouse)
        assert collect_sorted_rows(warehouse.retention.read(), "installs") == [(2,)]


class TestSearch:
    def test_platform_is_looked_up_by_account(self, make_feeds):
        lines = make_duplicate_reports(
            [f"mcc_9/{account}.csv" for account in "123"], campaign_line(1, "c")
        )
        lookup_rows = [("1", "android"), ("1", "IOS"), ("2", "web")]
        platforms = [
            {"account_id": account, "platform": name} for account, name in lookup_rows
        ]
        search_df = search_rows(
            make_feeds(search_report_lines=lines, account_platforms=platforms)
        )
        assert collect_sorted_rows(search_df, "account_id", "platform") == [
            ("1", 1),
            ("2", 0),
            ("3", None),
        ]

    def test_conversions_sum_flagged_types_from_conversion_report(self, make_feeds):
        lines = make_search_file(
            "20240301/mcc_9/1.csv", *(campaign_line(1, name) for name in "abc")
        )
        conversion_rows = [
            ("a", "4", "Open"),
            ("a", "6.50", "open"),
            ("a", "9", "gift"),
            ("b", "9", "gift"),
        ]
        conversions = [
            conversion_line(*row) for row in [*conversion_rows, ("c", "3", "twice")]
        ]
        lines += make_search_file("20240301/mcc_fix_9/1.csv", *conversions)
        lookup_rows = [("OPEN", 1), ("gift", 0), ("twice", 1), ("twice", 1)]
        types = [
            {"conversion_name": name, "is_cal": flag} for name, flag in lookup_rows
        ]
        feeds = make_feeds(search_report_lines=lines, conversion_types=types)
        actual = collect_sorted_rows(search_rows(feeds), "campaign_id", "conversions")
        assert actual == [("a", Decimal("10.5")), ("b", None), ("c", 6)]
        with pytest.raises(ValueError, match=r"conversion_types\[twice\]"):
            require_unique_lookups(feeds)

    def test_manager_account_files_are_skipped(self, make_feeds):
        paths = ["mcc_9-0/90.csv", "mcc_9-0/8-8.csv", "mcc_88/1.csv"]
        lines = make_duplicate_reports(paths, campaign_line(1, "c"))
        search_df = search_rows(make_feeds(search_report_lines=lines))
        assert collect_sorted_rows(search_df, "mcc", "account_id", "cost") == [
            ("88", "1", Decimal("1.5"))
        ]

    def test_configured_manager_is_skipped_even_without_its_own_mcc_directory(
        self, make_feeds, warehouse
    ):
        lines = make_duplicate_reports(
            ["mcc_9/88.csv", "mcc_9/1.csv"], campaign_line(1, "c")
        )
        managers_df = create_managers_df(warehouse.spark, ["8-8"])
        load_search(
            make_feeds(search_report_lines=lines), warehouse, managers=managers_df
        )
        assert collect_sorted_rows(warehouse.search_campaigns.read(), "account_id") == [
            ("1",)
        ]

    def test_days_in_range_are_fully_overwritten(self, make_feeds, warehouse):
        path = "20240301/mcc_9/1.csv"
        initial_lines = make_search_file(
            path, *(campaign_line(day, "old") for day in (1, 2, 3))
        )
        load_search(make_feeds(search_report_lines=initial_lines), warehouse)
        lines = [
            campaign_line(1, "outside"),
            campaign_line(2, "new"),
            campaign_line(2, "x", " --"),
        ]
        updated_feeds = make_feeds(
            search_report_lines=make_search_file(path, *lines, "cut,off", "Total,1")
        )
        for _ in range(2):
            load_search(updated_feeds, warehouse, days(2, 3))
            stored = collect_sorted_rows(
                warehouse.search_campaigns.read(), "stats_day", "campaign_id"
            )
            assert stored == [(march_date(1), "old"), (march_date(2), "new")]
            assert read_quarantine_verdicts(warehouse, "search_report_lines") == [
                "bad_layout",
                "bad_number",
            ]


class TestSocial:
    def test_account_active_on_any_day_is_loaded_for_entire_range(
        self, make_feeds, warehouse
    ):
        roster = [
            on_roster("in", -9, 1),
            on_roster("expired", -9, 0),
            on_roster("open", -9, None),
        ]
        accounts = ("in", "expired", "open", "unlisted")
        records = [
            make_insight(seq, 3, account_id=account)
            for seq, account in enumerate(accounts)
        ]
        feeds = make_feeds(social_insights=records, account_roster=roster)
        load_social(feeds, warehouse, days(1, 3))
        assert collect_sorted_rows(warehouse.social_ads.read(), "account_id") == [
            ("in",)
        ]

    def test_later_batches_overwrite_only_matching_keys(self, make_feeds, warehouse):
        batches = [
            [
                make_insight(2, 1, ad_name="first"),
                make_insight(3, 1, ad_id=None, ad_name="stays"),
            ],
            [
                make_insight(5, 1, ad_name="renamed", spend=""),
                make_insight(4, 1),
                make_insight(1, 1, ad_id=None),
            ],
            [
                make_insight(6, 1, campaign_name="plain"),
                make_insight(7, 1, spend="N/A"),
            ],
        ]
        for records in batches:
            feeds = make_feeds(
                social_insights=records, account_roster=[on_roster("s1")]
            )
            load_social(feeds, warehouse, days(1, 1))
        stored = collect_sorted_rows(
            warehouse.social_ads.read(), "ad_id", "ad_name", "spend"
        )
        assert stored == [(None, "stays", 1), ("ad1", "renamed", None)]
        assert read_quarantine_verdicts(warehouse, "social_insights") == [
            "bad_name",
            "bad_number",
        ]

    def test_invalid_record_is_quarantined_once_across_daily_loads(
        self, make_feeds, warehouse
    ):
        feeds = make_feeds(social_insights=[make_insight(1, 1, date_start="soon")])
        for day in (1, 2, 3):
            load_social(feeds, warehouse, days(day, day))
        assert read_quarantine_verdicts(warehouse, "social_insights") == ["bad_day"]


def test_story_day_without_valid_responses_keeps_existing_rows(make_feeds, warehouse):
    def make_daily_responses(day: int, spend: int) -> list[dict]:
        metrics = {
            "spend": spend,
            "impressions": 2000,
            "swipes": 7,
            "total_installs": 0,
        }
        return [
            make_story_response(
                day, day, make_campaign_list({"id": "c", "name": "p_ios_US_42_c7"})
            ),
            make_story_response(day + 10, day, make_campaign_stats(metrics), "c"),
        ]

    load_story(
        make_feeds(
            story_responses=make_daily_responses(1, 3_500_000)
            + make_daily_responses(2, 1)
        ),
        warehouse,
    )
    failed_response = make_story_response(
        20, 1, make_story_error("E1008", "Asia/Shanghai")
    )
    load_story(
        make_feeds(
            story_responses=[failed_response, *make_daily_responses(2, 7_000_000)]
        ),
        warehouse,
    )
    stored = collect_sorted_rows(
        warehouse.story_campaigns.read(), "spend", "paid_ecpm", "ecpsu", "ecpi", "os"
    )
    assert stored == [
        (Decimal("3.5"), 1.75, 0.5, 0.0, "IOS"),
        (7, 3.5, 1.0, 0.0, "IOS"),
    ]
    assert read_quarantine_verdicts(warehouse, "story_responses") == ["failed"]


class TestUnifiedFact:
    def test_installs_fan_out_per_country_and_identical_rows_are_deduplicated(
        self, make_feeds, warehouse
    ):
        country_spend = [("US", "1"), ("UK", "1"), ("GB", "1"), ("uk", "2")]
        records = [
            make_insight(n, 1, country=c, spend=spend)
            for n, (c, spend) in enumerate(country_spend)
        ]
        lines = [
            installs(1, 10, ad_id="ad1"),
            installs(1, 3, ad_id="no spend"),
            installs(1, 4),
        ]
        feeds = make_feeds(
            social_insights=[*records, make_insight(9, 1, ad_id=None)],
            account_roster=[on_roster("s1")],
            attribution_reports=make_download(2, 1, 1, *lines),
        )
        build_unified(feeds, warehouse, days(1, 1))
        stored = collect_sorted_rows(
            warehouse.unified_ads.read(), "country", "cost", "af_install"
        )
        assert stored == [("GB", 1, 10), ("GB", 2, 10), ("US", 1, None), ("US", 1, 10)]

    def test_rows_fan_out_per_code_and_source_deletes_propagate(
        self, make_feeds, warehouse
    ):
        paths = ["mcc_8/1.csv", "mcc_9/1.csv", "mcc_9/2.csv", "mcc_9/3.csv"]
        lines = make_duplicate_reports(
            paths, campaign_line(1, "c"), campaign_line(2, "c")
        )
        lookup_rows = [("1", "a"), ("1", "a"), ("2", "a"), ("2", "b")]
        codes = [{"account_id": account, "code": code} for account, code in lookup_rows]
        feeds = make_feeds(search_report_lines=lines, account_codes=codes)
        build_unified(feeds, warehouse, days(1, 2))
        build_unified(make_feeds(), warehouse, days(2, 2))
        stored_df = warehouse.unified_ads.read()
        stored_codes = collect_sorted_rows(stored_df, "account_id", "code")
        assert stored_codes == [("1", "a"), ("2", "a"), ("2", "b"), ("3", None)]
        shared_values = set(
            collect_sorted_rows(
                stored_df, "stats_day", "ad_name", "ad_id", "platform", "country"
            )
        )
        assert shared_values == {(march_date(1), "--", "0", "iOS", "GB")}


class TestDailyRun:

    def test_rejects_unknown_mode(self, make_feeds, warehouse):
        with pytest.raises(ValueError, match="unknown mode"):
            DailyRun(make_feeds(), warehouse, "everything", ALL_DAYS)


def test_revalidation_does_not_duplicate_quarantined_rows(spark, messy_dir, warehouse):
    for _ in range(2):
        counts_df = validate_feeds(Feeds(spark, messy_dir), warehouse)
        invalid_counts = dict(
            counts_df.filter("verdict != 'ok'")
            .groupBy("feed")
            .sum("row_count")
            .collect()
        )
        assert {
            feed: warehouse.quarantine(feed).read().count() for feed in FEED_VALIDATORS
        } == invalid_counts


def test_reload_scans_feed_only_for_downloads_valid_rows_and_invalid_rows(
    make_feeds, warehouse, configure, written_plans
):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    initial_rows = make_download(5, 1, 2, installs(1, 3), installs(2, "N/A"))
    load_retention(make_feeds(retention_reports=initial_rows), warehouse)
    superseded_rows = make_download(6, 1, 2, installs(1, 4), installs(2, "N/A"))
    feeds = make_feeds(
        retention_reports=superseded_rows + make_download(7, 1, 2, installs(2, 5))
    )
    load_retention(feeds, warehouse)
    plan_lines = "".join(written_plans).splitlines()
    assert sum("FileScan" in line and feeds.folder in line for line in plan_lines) == 3
    assert collect_sorted_rows(warehouse.retention.read(), "stats_day", "installs") == [
        (march_date(2), 5)
    ]
    assert (
        read_quarantine_verdicts(warehouse, "retention_reports") == ["bad_number"] * 2
    )
