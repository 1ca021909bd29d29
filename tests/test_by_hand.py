"""Test reports, analyses and audits on small synthetic feeds against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from adtally import DayRange, Feeds
from adtally.jobs import discover_jobs
from adtally.plans.event_reports import EVENT_REPORTS
from tests.builders import (
    actions,
    march_timestamp,
    make_campaign_list,
    make_campaign_stats,
    make_catalog_ad,
    make_download,
    make_event,
    make_insight,
    installs,
    march_date,
    on_roster,
    collect_sorted_rows,
    make_search_file,
    make_story_error,
    make_story_response,
    write_feeds,
)
from tests.compare import assert_same_rows

JOBS = discover_jobs()
REGISTER = "af_complete_registration"
CONNECT = "af_custom_event_linkd_connect"
BUY = "af_purchase"
MONDAY = date(2024, 2, 26)

CATALOG = [
    make_catalog_ad(
        "a", "A", campaign_name="first", media_source="net", time_zone="Asia/Kathmandu"
    ),
    make_catalog_ad(
        "b", "B", campaign_name="ReTargeting", time_zone="America/New_York"
    ),
]


def make_event_feeds(*event_specs: tuple) -> dict:
    """Build feeds from (type, time, user, ad, extra fields) tuples, emitting each event twice."""
    events = [
        make_event(event_id, event_type, ts, user_id, ad_id=ad_id, **dict(*fields))
        for event_id, (event_type, ts, user_id, ad_id, *fields) in enumerate(
            event_specs
        )
    ]
    return {"ad_events": events * 2, "ad_catalog": CATALOG}


def social(*records: dict, **extra_feeds: list) -> dict:
    """Build feeds with sequentially numbered insight records and a roster entry for account s1."""
    insights = [{**record, "seq": seq} for seq, record in enumerate(records)]
    return {
        "social_insights": insights,
        "account_roster": [on_roster("s1")],
        **extra_feeds,
    }


def spent(day: int, amount: object, **fields: object) -> dict:
    return make_insight(0, day, spend=str(amount), **fields)


def search(*daily_costs: tuple[int, int], path: str = "mcc_9/1.csv") -> list[dict]:
    """Build a search report from (day, cost) pairs for one campaign with a budget of 5."""
    lines = (
        f"{march_date(day)},c,x-y-us,on,Shop,5000000,10,1,{cost}000000"
        for day, cost in daily_costs
    )
    return make_search_file(f"20240301/{path}", *lines)


def make_account_link_feeds(*links: str) -> dict:
    """Build an account listing from `manager>client` links under configured manager 1."""
    pairs = enumerate(link.split(">") for link in links)
    rows = [
        {"seq": n, "mcc": "1", "manager_id": m or None, "account_id": a}
        for n, (m, a) in pairs
    ]
    return {"account_listing": rows}


def cost(micros: int) -> dict:
    return {"cost_micros": micros}


def revenue(amount: int) -> dict:
    return {"revenue": Decimal(amount)}


COHORT_FEEDS = make_event_feeds(
    ("install", march_timestamp(1, 23), 1, "a"),
    ("install", march_timestamp(5), 1, "b"),
    (REGISTER, march_timestamp(1, 22), 1, None),
    *[(REGISTER, march_timestamp(1, 23), 1, None)] * 2,
    ("session", march_timestamp(2), 1, None),
    ("session", march_timestamp(9), 1, None),
    ("session", march_timestamp(31, 23), 1, None),
    (BUY, march_timestamp(40), 1, None, revenue(5)),
    (BUY, march_timestamp(41), 1, None, revenue(-2)),
)
DELIVERY_FEEDS = make_event_feeds(
    ("impression", march_timestamp(1, 18.25, -1), 1, "a", cost(10)),
    ("impression", march_timestamp(1, 18.25), 1, "a", cost(20)),
    ("impression", march_timestamp(1, 19), None, "a"),
    *[("click", march_timestamp(1, 20), 1, "a", cost(100))] * 2,
    ("click", march_timestamp(10, 12), 2, "b", cost(7)),
)
DUPLICATE_SEARCH_ROWS = search((1, 3)) + search((1, 3), path="mcc_8/1.csv")
CONFLICTING_ACCOUNT_CODES = [{"account_id": "1", "code": code} for code in "xy"]
INSTALLS_WITH_IMMATURE_COHORT = [installs(1, 8, retention_day_1="2"), installs(3, 9)]
TWO_ACCOUNT_SEARCH_ROWS = search((1, 4), path="mcc_1/4.csv") + search(
    (1, 5), path="mcc_1/5.csv"
)
HIERARCHY_FEEDS = make_account_link_feeds(
    ">1", "1>2", "1>3", "2>4", "3>4", "2>5", "7>8", "8>7"
)

# Job name -> (input feeds, columns to compare, expected rows).
CASES = {
    "campaign_performance_report": (
        DELIVERY_FEEDS,
        "stats_day campaign_name impressions clicks cost_micros",
        [(march_date(1), "first", 3, 2, 230)],
    ),
    "ad_insights_report": (
        DELIVERY_FEEDS,
        "ad_id impressions reach actions.value unique_actions.value",
        [("a", 3, 1, ["2"], ["1"]), ("b", 0, 0, ["1"], ["1"])],
    ),
    "local_day_stats_report": (
        DELIVERY_FEEDS,
        "local_day day_start day_end spend_micros",
        [
            (march_date(1), march_timestamp(0, 18.25), march_timestamp(1, 18.25), 10),
            (march_date(2), march_timestamp(1, 18.25), march_timestamp(2, 18.25), 220),
            (march_date(10), march_timestamp(10, 5), march_timestamp(11, 4), 7),
        ],
    ),
    "conversions_by_name_report": (
        make_event_feeds(
            *(
                ("conversion", march_timestamp(1), 1, "a", {"conversion_name": name})
                for name in "XXy"
            ),
            ("conversion", march_timestamp(1), 1, "unknown", {"conversion_name": "X"}),
        )
        | {"conversion_types": [{"conversion_name": "x", "is_cal": 1}] * 2},
        "conversion_name conversions counted",
        [("X", 2, True), ("y", 1, False)],
    ),
    "last_touch_attribution": (
        make_event_feeds(
            *(("install", march_timestamp(9), user_id, "a") for user_id in range(4)),
            ("click", march_timestamp(9, -168), 0, "a"),
            ("impression", march_timestamp(9), 0, "b"),
            ("click", march_timestamp(9, -168, -1), 1, "a"),
            ("impression", march_timestamp(9, -24), 1, "b"),
            ("impression", march_timestamp(9, -24, -1), 2, "a"),
            ("click", march_timestamp(9, 0, 1), 2, "a"),
            ("click", march_timestamp(9), 3, "a"),
            ("click", march_timestamp(9), 3, "b"),
        ),
        "user_id touch_type touch_event_id agrees",
        [
            (0, "click", 4, True),
            (1, "impression", 7, False),
            (2, "organic", None, False),
        ]
        + [(3, "click", 11, False)],
    ),
    "multi_touch_attribution": (
        make_event_feeds(
            ("install", march_timestamp(9), 1, None),
            ("click", march_timestamp(9, -168, -1), 1, "a"),
            ("click", march_timestamp(8), 1, "b"),
            ("click", march_timestamp(8), 1, "a"),
            ("click", march_timestamp(9), 1, "a"),
        ),
        "campaign_id touches first_click last_click linear time_decay",
        [("A", 2, 0, 1, 2 / 3, 0.75), ("B", 1, 1, 0, 1 / 3, 0.25)],
    ),
    "click_timing_screen": (
        make_event_feeds(
            *(("install", march_timestamp(5), user_id, "a") for user_id in range(7)),
            *(
                ("click", march_timestamp(5, 0, -s), n, "a")
                for n, s in enumerate((0, 9, 9, 10, 86_400, 86_401))
            ),
            ("click", march_timestamp(5), 6, "b"),
        ),
        "installs timed too_fast too_slow verdict",
        [(7, 6, 3, 1, "ok")],
    ),
    "ad_frequency_response": (
        make_event_feeds(
            *(("impression", march_timestamp(1), n, "a") for n in (1, 1, 1, 2, 3)),
            ("click", march_timestamp(0), 2, "a"),
        ),
        "frequency users clickers reach_at_least",
        [(1, 2, 1, 3), (3, 1, 0, 1)],
    ),
    "spend_on_existing_users": (
        make_event_feeds(
            ("session", march_timestamp(1, 5), 1, None),
            ("click", march_timestamp(1, 5), 1, "b", cost(1)),
            *[("click", march_timestamp(1, 5, 1), 1, "b", cost(1))] * 2,
            ("impression", march_timestamp(1), None, "b", cost(1)),
        ),
        "audience is_retargeting clicks users cost_share",
        [("existing", "TRUE", 2, 1, 0.5), ("new", "TRUE", 1, 1, 0.25)]
        + [("unknown", "TRUE", 0, 0, 0.25)],
    ),
    "budget_pacing": (
        {"search_report_lines": search((0, 6), (1, 6), (1, 7), (3, 6), (4, 5))},
        "stats_day month_cost days_over",
        [
            (march_date(0), 6, 1),
            (march_date(1), 7, 2),
            (march_date(3), 13, 1),
            (march_date(4), 18, 0),
        ],
    ),
    "spend_anomalies": (
        social(
            *(
                spent(day, amount)
                for day, amount in enumerate((2, 2, 6, 6, 3, 5, 10), start=1)
            )
        ),
        "stats_day kind baseline history_days",
        [(march_date(7), "spike", 4.0, 6)],
    ),
    "rolling_install_cost": (
        social(
            *(spent(1, 6), spent(8, 10)),
            attribution_reports=make_download(
                9, 1, 2, installs(1, 3, ad_id="ad1"), installs(2, 4, ad_id="ad1")
            ),
        ),
        "stats_day cpi_7d previous_cpi_7d",
        [(march_date(1), 2.0, 0.0), (march_date(8), 2.5, 2.0)],
    ),
    "retention_rates": (
        {"retention_reports": make_download(9, 1, 3, *INSTALLS_WITH_IMMATURE_COHORT)},
        "week installs rate_1 rate_7",
        [(MONDAY, 17, 0.25, None)],
    ),
    "top_campaigns_by_country": (
        social(
            *(spent(1, 1 + 2 * (name == "f"), campaign_id=name) for name in "fedcba")
        ),
        "position campaign_id cost_share",
        [
            (1, "f", 0.375),
            *((index + 2, name, 0.125) for index, name in enumerate("abcd")),
        ],
    ),
    "code_monthly_statement": (
        {
            "search_report_lines": search((0, 2), (1, 3)),
            "account_codes": CONFLICTING_ACCOUNT_CODES,
        },
        "code cost shared_cost previous_cost",
        [(code, *costs) for code in "xy" for costs in ((2, 2, None), (3, 3, 2))],
    ),
    "unit_costs_cube": (
        {"search_report_lines": search((1, 2), (3, 4))},
        "week rolled_up media_source ecpm cost_per_conversion",
        [
            (MONDAY, grouping_id, "all" if grouping_id > 7 else None, 300.0, 0.0)
            for grouping_id in range(16)
        ],
    ),
    "installs_allocated_by_country": (
        social(
            *(spent(1, 1, country=country) for country in (None, "uk", "DE")),
            attribution_reports=make_download(2, 1, 1, installs(1, 5, ad_id="ad1")),
        ),
        "country af_install af_day1",
        [(None, 1, None), ("DE", 2, None), ("GB", 2, None)],
    ),
    **dict.fromkeys(
        ("adset_attribution", "unified_adset_performance"),
        (
            social(
                *(spent(1, 2, ad_id=ad_id) for ad_id in "pq"),
                attribution_reports=make_download(
                    2, 1, 1, *[installs(1, 5, adset_id="set1")] * 2
                ),
            ),
            "adset_id cost af_install",
            [("set1", 4, 10)],
        ),
    ),
    **dict.fromkeys(
        ("three_network_spend", "campaign_return_on_spend"),
        (
            social(
                spent(1, 2),
                search_report_lines=DUPLICATE_SEARCH_ROWS,
                attribution_reports=make_download(
                    2, 1, 1, installs(1, 5, campaign_id="c")
                ),
            ),
            "network cost af_install",
            [("search", 3, 5), ("social", 2, 0)],
        ),
    ),
    "campaign_retention_cost": (
        social(
            *(
                spent(day, 6, campaign_name=name)
                for day, name in enumerate(("o_ld", "n_ew", "b_oth"))
            ),
            spent(1, 1, campaign_id="c2", campaign_name="b_oth"),
            retention_reports=make_download(
                *(9, 1, 1, installs(1, 4, campaign_name="o_ld", retention_day_7="2")),
                *(installs(1, 5, campaign_name="b_oth"), installs(1, 6)),
            ),
        ),
        "status campaign_id cost installs cost_per_retained_7",
        [
            ("ambiguous", None, 0, 5, 0),
            ("campaign", "c1", 18, 4, 3),
            ("campaign", "c2", 1, 0, 0),
        ]
        + [("unmatched", None, 0, 6, 0)],
    ),
    "ad_entity_directory": (
        social(
            *(
                spent(day, 1, ad_name=n, country=n)
                for day, n in ((1, "z"), (2, "a"), (2, "b"))
            ),
            spent(3, 1, adset_id=None),
        ),
        "level name parent_id name_count last_day",
        [
            ("account", None, None, 0, march_date(3)),
            ("ad", "b", "set1", 3, march_date(3)),
        ]
        + [
            ("adset", None, "c1", 0, march_date(2)),
            ("campaign", "promo_ANDR_x", "s1", 1, march_date(3)),
        ],
    ),
    "story_campaign_history": (
        {
            "story_responses": [
                make_story_response(
                    day, day, make_campaign_list({"id": "c", "name": name})
                )
                for day, name in ((1, "x"), (3, "x"), (5, "y"), (6, "x"))
            ]
        },
        "version name valid_to last_seen",
        [
            (1, "x", march_date(5), march_date(3)),
            (2, "y", march_date(6), march_date(5)),
            (3, "x", None, march_date(6)),
        ],
    ),
    "cost_reconciliation": (
        {
            "search_report_lines": DUPLICATE_SEARCH_ROWS,
            "account_codes": CONFLICTING_ACCOUNT_CODES,
        },
        "loaded_cost merged_cost repeated_cost unified_cost",
        [(6, 3, 3, 6)],
    ),
    "search_double_loads": (
        {"search_report_lines": DUPLICATE_SEARCH_ROWS},
        "copies managers excess_cost consistent",
        [(2, ["8", "9"], 3, True)],
    ),
    "lookup_key_audit": (
        {
            "search_report_lines": DUPLICATE_SEARCH_ROWS,
            "account_codes": CONFLICTING_ACCOUNT_CODES,
        },
        "lookup finding entries used_rows",
        [("account_codes", "repeated", 2, 2), ("account_platforms", "missing", 0, 2)],
    ),
    "campaign_naming_audit": (
        social(spent(1, 1), spent(1, 2, campaign_name="x_android"))
        | {"search_report_lines": DUPLICATE_SEARCH_ROWS},
        "problem cost",
        [("no_country", 6), ("no_platform", 2)],
    ),
    "search_file_check": (
        {
            "search_report_lines": search((1, 3))
            + make_search_file(
                "20240301/mcc_fix_9/1.csv", "2024-03-01,c,n,on,S,2,x", "Total,,,,,2,"
            )
            + make_search_file(
                "20240301/mcc_fix_9/2.csv", "2024-03-01,c,n,on,S,N/A,x", "Total,,,,,2,"
            )
        },
        "status bad_lines has_companion",
        [("mismatch", 1, False), ("ok", 0, True), ("truncated", 0, True)],
    ),
    "installs_without_spend": (
        social(
            spent(1, 1),
            attribution_reports=make_download(
                *(3, 1, 2, installs(1, 1, ad_id="ad1"), installs(2, 2, ad_id="ad1")),
                *(installs(1, 3), installs(1, 4, campaign_id="c1")),
            ),
        ),
        "reason installs",
        [("no_ids", 3), ("other_day", 2), ("unknown_ids", 4)],
    ),
    "install_discrepancy": (
        social(
            *(
                spent(day, 1, actions=actions(("mobile_app_install", "10")))
                for day in (1, 2)
            ),
            attribution_reports=make_download(
                3,
                1,
                2,
                installs(1, 8, campaign_id="c1"),
                installs(2, 7, campaign_id="c1"),
            ),
        ),
        "days claimed attributed days_off",
        [(2, 20, 15, 1)],
    ),
    "social_dropped_spend": (
        social(
            spent(1, 1),
            spent(2, 2, campaign_name="plain"),
            *[spent(1, 3, account_id="s9")] * 2,
        ),
        "reason records spend",
        [("bad_name", 1, 2), ("off_roster", 1, 3)],
    ),
    "social_coverage_gaps": (
        social(spent(3, 1), spent(4, "N/A"))
        | {"account_roster": [on_roster("s1", 1, 4), on_roster("s1", 6, 6)]},
        "gap_start days",
        [(march_date(1), 2), (march_date(4), 1), (march_date(6), 1)],
    ),
    "restatement_settling": (
        {
            # Day 1 is missing from the second download, and the empty third download is a no-op.
            "attribution_reports": make_download(3, 1, 1, installs(1, 5))
            + make_download(5, 1, 2, installs(2, 7))
            + make_download(9, 1, 2),
            # The provider's total row is excluded, and an empty download clears the day.
            "retention_reports": make_download(
                3, 1, 1, installs(1, 5), installs(1, 5, country="all")
            )
            + make_download(9, 1, 1),
        },
        "feed age installs installs_off",
        [
            ("attribution_reports", *metrics)
            for metrics in ((2, 5, 5), (3, 7, 0), (4, 0, 0))
        ]
        + [("retention_reports", 2, 5, 5), ("retention_reports", 8, 0, 0)],
    ),
    "restatement_changes": (
        {
            "attribution_reports": make_download(3, 1, 1, installs(1, 5))
            + make_download(3, 1, 1, installs(1, 1, campaign_id="a"))
            + make_download(4, 1, 1)
            + make_download(
                5, 1, 1, *[installs(1, 3)] * 2, installs(1, 2, campaign_id="b")
            )
        },
        "campaign_id change old_installs new_installs",
        [(None, "changed", 5, 6), ("a", "removed", 1, None), ("b", "added", None, 2)],
    ),
    "attribution_retention_agreement": (
        {
            "attribution_reports": make_download(
                5, 1, 3, *(installs(day, 20) for day in (1, 2, 3))
            ),
            "retention_reports": make_download(
                5,
                1,
                3,
                installs(1, 19),
                installs(2, 18),
                installs(3, 20, country="all"),
            ),
        },
        "stats_day status",
        [
            (march_date(1), "close"),
            (march_date(2), "apart"),
            (march_date(3), "ads_only"),
        ],
    ),
    "download_coverage": (
        {
            "retention_reports": make_download(5, 1, 3, installs(1, 1), installs(2, 1))
            + make_download(6, 2, 2)
        },
        "status downloads stored_rows",
        [("cleared", 2, 0), ("empty", 1, 0), *[("missing", 0, 0)] * 237, ("ok", 1, 1)],
    ),
    "feed_validation": (
        social(
            spent(1, 1),
            spent(1, "N/A", campaign_name="plain"),
            spent(1, 1, campaign_name=None),
        )
        | {
            "retention_reports": make_download(
                5, 1, 1, *[installs(2, 1)] * 2, installs(2, 2.5)
            )
        },
        "fetched_day verdict row_count",
        [(march_date(2), verdict, 1) for verdict in ("bad_name", "bad_number", "ok")]
        + [(march_date(5), "bad_number", 1), (march_date(5), "out_of_range", 2)],
    ),
    "story_account_zones": (
        {
            "story_responses": [
                make_story_response(1, 10, make_story_error("E1", "Asia/Shanghai")),
                make_story_response(
                    2, 11, make_story_error("E1008", "use Asia/Shanghai")
                ),
                make_story_response(3, 12, make_campaign_list()),
            ]
        },
        "day_start day_end zone_errors other_failures",
        [
            (march_timestamp(10, 8), march_timestamp(11, 7), 0, 1),
            (march_timestamp(10, 16), march_timestamp(11, 16), 1, 0),
        ]
        + [(march_timestamp(11, 16), march_timestamp(12, 16), 0, 0)],
    ),
    "story_all_buckets": (
        {
            "story_responses": [
                make_story_response(
                    1, 1, make_campaign_stats(*({"swipes": n} for n in (1, 2, 3))), "c"
                ),
                make_story_response(2, 2, make_campaign_stats({"spend": 500_000}), "c"),
            ]
        },
        "day swipes_ups spend",
        [
            (march_date(1), 1, None),
            (march_date(2), None, Decimal("0.5")),
            (march_date(3), 3, None),
        ],
    ),
    "social_delivery_filter": (
        social(
            spent(1, 2, delivery_info="limited"), spent(1, 9, delivery_info="inactive")
        ),
        "ads spend",
        [(1, 2)],
    ),
    "account_day_spine": (
        {
            "account_roster": [
                on_roster("s1", 31, 40),
                on_roster("s2", 5, 4),
                on_roster("s3", 32),
            ]
        },
        "account_id in_use",
        [("s1", False)] * 59 + [("s1", True)] + [("s2", False)] * 60,
    ),
    "report_accounts": (
        make_account_link_feeds(">1", "1>2-2", "3>22"),
        "mcc account_id",
        [("1", "22")],
    ),
    "new_deliveries_run": (
        {
            "attribution_reports": make_download(
                17, 1, 2, installs(1, 1), installs(2, 1)
            )
            + make_download(25, 1, 1, installs(1, 9))
            + make_download(18, 1, 2, installs(1, 5), installs(2, 5))
        },
        "run stats_day total",
        [
            (1, march_date(1), 1),
            (1, march_date(2), 1),
            (2, march_date(1), 9),
            (2, march_date(2), 1),
        ]
        + [(3, march_date(1), 9), (3, march_date(2), 5)],
    ),
    "event_reports_refresh": (
        make_event_feeds(
            *(("conversion", march_timestamp(day), 1, "a") for day in (0, 1, 32)),
            *(
                (
                    "conversion",
                    march_timestamp(day),
                    1,
                    "a",
                    {"received_at": march_timestamp(4)},
                )
                for day in (0, 1)
            ),
        ),
        "stats_day first_total",
        [(march_date(0), 1), (march_date(1), 2)],
    ),
    "stream_campaign_hours": (
        make_event_feeds(
            (
                "click",
                march_timestamp(1, 1, -1),
                1,
                "a",
                {"received_at": march_timestamp(1, 2, -1)},
            ),
            (
                "click",
                march_timestamp(1, 1),
                1,
                "unknown",
                {"received_at": march_timestamp(1, 2, 1)},
            ),
        ),
        "hour_start campaign_id clicks late_events",
        [(march_timestamp(1), "A", 1, 0), (march_timestamp(1, 1), None, 1, 1)],
    ),
    "stream_click_install_match": (
        make_event_feeds(
            ("install", march_timestamp(9), 1, "a"),
            *(
                ("click", march_timestamp(9, 0, seconds), 1, "a")
                for seconds in (-604_801, -604_800, 0, 1)
            ),
        ),
        "click_event_id delay_seconds claimed",
        [(2, 604_800, True), (3, 0, True)],
    ),
    "manager_spend_rollup": (
        HIERARCHY_FEEDS | {"search_report_lines": TWO_ACCOUNT_SEARCH_ROWS},
        "manager_id descendants spending_accounts levels cost",
        [("1", 4, 2, 2, 9), ("2", 2, 2, 1, 9), ("3", 1, 1, 1, 4)]
        + [("7", 1, 0, 1, 0), ("8", 1, 0, 1, 0)],
    ),
    "flatten_account_tree": (
        HIERARCHY_FEEDS,
        "path",
        [(path,) for path in ("1", "1/2", "1/2/4", "1/2/5", "1/3", "1/3/4")],
    ),
    "account_groups": (
        HIERARCHY_FEEDS,
        "group_id group_size connected",
        [("1", 5, True)] * 5 + [("7", 2, False)] * 2,
    ),
    "root_accounts": (
        HIERARCHY_FEEDS,
        "account_id direct_clients configured",
        [("1", 2, True)],
    ),
    "account_adjacency": (
        make_account_link_feeds("9>1-0", "10>10"),
        "account_id listed parents children",
        [("10", True, ["10", "9"], ["10"]), ("9", False, [], ["10"])],
    ),
}


def as_collected(value: object) -> object:
    """Convert timestamps to naive local time, as Spark collects them, and allow float rounding."""
    if isinstance(value, datetime):
        return value.astimezone().replace(tzinfo=None)
    return pytest.approx(value) if isinstance(value, float) else value


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(spark, for_each_name, tmp_path, name):
    def check_job(job_name: str) -> None:
        feeds, columns, expected = CASES[job_name]
        actual = collect_sorted_rows(
            JOBS[job_name](spark, write_feeds(tmp_path / job_name, **feeds)),
            *columns.split(),
        )
        assert actual == [tuple(map(as_collected, row)) for row in expected]

    for_each_name(check_job)


@pytest.mark.parametrize("name", EVENT_REPORTS)
def test_date_range_report_matches_filtered_full_report(
    spark, for_each_name, data_root, name
):
    feeds = Feeds(spark, str(data_root / "sf0.01"))
    date_range = DayRange(march_date(9), march_date(11))

    def check_report(report_name: str) -> None:
        report = EVENT_REPORTS[report_name]
        input_dfs = [feeds[feed] for feed in report.feeds]
        expected = (
            report.compute(*input_dfs).filter(date_range.covers(report.day)).toArrow()
        )
        assert expected.num_rows
        assert_same_rows(report.compute(*input_dfs, date_range), expected)

    for_each_name(check_report)
