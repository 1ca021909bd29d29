"""Generate small random feeds with a high rate of edge cases.

IDs, dates and timestamps have low cardinality, so duplicates, ties and boundary values are common.
The malformed text is synthetic test data.
"""

from __future__ import annotations

import csv
import io
import json
from decimal import Decimal
from random import Random

from tests.builders import (
    actions,
    march_timestamp,
    make_campaign_list,
    make_campaign_stats,
    make_catalog_ad,
    make_download,
    make_event,
    make_insight,
    march_date,
    on_roster,
    make_search_file,
    make_story_error,
    make_story_response,
)

DAYS = [-1, 0, 1, 2, 3, 4, 5, 6, 14, 31, 32]
TEXTS = [
    "plain",
    "NA",
    "None",
    " padded ",
    'say "hi", twice',
    "back\\slash",
    "夜市🎉",
    "",
    None,
]
COUNTRIES = ["US", "US", "UK", "uk", "GB", "all", "", None]
CAMPAIGNS = ["c1", "c2", "c3", "C1", None]
ADS = ["ad1", "ad2", "ad3", "0", "99999999999999999", None]
NAMES = ["first_open", "First_Open", "signup", "level, five", "unlisted", None]
STORY_NAMES = [
    "p_ios_US_42_c7",
    "p_ios_US_42",
    "a\tb_andr__\\N_",
    "x\r\n_a_b_c_d_e",
    "",
    None,
]
ZONES = ["Asia/Shanghai", "America/Havana", "Asia/Kolkata", "PST", "+08:00", "", None]
EVENT_TYPES = [
    *("impression", "click") * 4,
    *("install", "session") * 2,
    *("video_view", "conversion"),
    *("af_complete_registration", "af_custom_event_linkd_connect", "af_purchase"),
]


class MessyFeedGenerator(Random):
    """Seeded random generator that produces a complete set of input feeds."""

    def feeds(self) -> dict[str, list[dict]]:
        account_ids = ["11", "22", "2-2", "s1", "s2", None]
        return {
            "attribution_reports": self._downloads(self._ad_line),
            "retention_reports": self._downloads(self._cohort_line),
            "search_report_lines": self._search_lines(),
            "social_insights": [
                self._insight(seq) for seq in self.sample(range(9000), 900)
            ],
            "story_responses": [
                self._response(n) for n in self.sample(range(900), 250)
            ],
            "ad_events": self._with_repeats(
                list(map(self._event, self.sample(range(9000), 3000)))
            ),
            "ad_catalog": [self._catalog_ad(f"ad{n}") for n in range(2, 12)],
            "account_listing": [
                self._listing_entry(seq) for seq in self.sample(range(99), 40)
            ],
            "account_codes": self._draw(
                9,
                account_id=account_ids,
                code=["a", "A", None],
                media_source=["net", None],
            ),
            "account_platforms": self._draw(
                4,
                account_id=account_ids[:3],
                platform=["ios", "IOS", "android", "web", None],
            ),
            "account_roster": [
                on_roster("s1", -2, 4),
                on_roster("s1", 2, 15),
                on_roster("s2", 6, 2),
                on_roster("s3", None, 9),
                on_roster("s4", 31, 90),
                on_roster(None),
            ],
            "conversion_types": self._draw(
                9, conversion_name=NAMES, is_cal=[1, 1, 1, 0, 2, None]
            ),
        }

    def _draw(self, count: int, **choices: list) -> list[dict]:
        return [
            {field: self.choice(values) for field, values in choices.items()}
            for _ in range(count)
        ]

    def _with_repeats(self, rows: list) -> list:
        rows = rows + self.sample(rows, len(rows) // 6)
        return self.sample(rows, len(rows))

    def _mostly(self, default: object, *edge_cases: object) -> object:
        return default if self.random() < 0.93 else self.choice(edge_cases)

    def _day_text(self, day: int) -> str | None:
        date = march_date(day)
        slash_date = f"{date.year}/{date.month}/{date.day}"
        formats = [
            *(
                str(date),
                f"{date}T23:30:00-07:00",
                f"{date} 00:00:00",
                slash_date,
                f"{slash_date} 0:00",
            ),
            *(f"{date:%Y%m%d}", f"{date:%b} {date.day}, {date.year}"),
        ]
        invalid = [
            "2024-02-30",
            "20240230",
            "Feb 30, 2024",
            "2024-3-1",
            "2024",
            f" {date}",
        ]
        return self._mostly(
            self.choice(formats), *invalid, f"{date} noon", "0000-00-00", "", None
        )

    def _count(self) -> str | None:
        valid = str(self.choice([0, 1, 2, 5, 19, 20, 21, 300]))
        return self._mostly(
            valid, "", None, "", None, "007", "N/A", "1,204", "2.5", "-1", " 3"
        )

    def _amount(self) -> str | None:
        valid = self.choice(["0", "0.4", "1", "1.00", "2.5", "10"])
        return self._mostly(
            valid, "", None, "-3.25", "0.000001", "1.", ".5", "1e3", "0.1234567"
        )

    def _downloads(self, make_line) -> list[dict]:
        rows = []
        for _ in range(30):
            start_day = self.choice(DAYS)
            end_day = self._mostly(start_day + self.randint(0, 2), start_day - 1)
            lines = [
                {
                    "install_time": self._day_text(
                        self.randint(start_day, start_day + 2)
                    ),
                    **make_line(),
                }
                for _ in range(self.choice([0, 1, 25, 40]))
            ]
            fetch_day = self.choice([20, 21, 24, 25, 26, 28])
            platform = self._mostly(self.choice(["android", "ios"]), "web", "iOS")
            rows += make_download(
                fetch_day, start_day, end_day, *lines, platform=platform
            )
        return self._with_repeats(rows)

    def _ad_line(self) -> dict:
        metrics = ("installs", "retention_day_1", "purchase_event_counter")
        (dimensions,) = self._draw(
            1,
            media_source=["net", "other", None],
            campaign_id=[*CAMPAIGNS, "elsewhere", ""],
            adset_id=["set1", "set2", None],
            ad_id=[*ADS, "elsewhere", ""],
            ad_name=[*TEXTS, "two\nlines"],
        )
        return {
            **dimensions,
            **{name: self._count() for name in metrics},
            "revenue": self._amount(),
        }

    def _cohort_line(self) -> dict:
        metrics = ("installs", *(f"retention_day_{age}" for age in (1, 7, 14, 30)))
        sources = ["net", "net", "other", "all", "All", None]
        (dimensions,) = self._draw(
            1, media_source=sources, country=COUNTRIES, partner=TEXTS
        )
        return {**dimensions, **{name: self._count() for name in metrics}}

    def _search_line(self, day: int, is_conversion_report: bool) -> str:
        campaign_name = self.choice(
            ["a-b-US-c", "a-b-uk", "a-b-", "a-b", 'x-"y", z-DE', None]
        )
        day_text = self._day_text(self._mostly(day, day - 1))
        fields = [
            day_text,
            self.choice(CAMPAIGNS),
            campaign_name,
            "enabled",
            self.choice(TEXTS),
        ]
        if is_conversion_report:
            fields += [self._amount(), self.choice(NAMES)]
        else:
            micros = [
                self._mostly(str(self.randint(0, 4) * 750_000), "", " --")
                for _ in range(2)
            ]
            fields += [micros[0], self._count(), self._count(), micros[1]]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=self._mostly(csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
        ).writerow(fields)
        line = buffer.getvalue().removesuffix("\r\n")
        return self._mostly(
            line, line[:25], line + ",", line.replace("enabled", 'en"abled'), ""
        )

    def _search_lines(self) -> list[dict]:
        files = {}
        for _ in range(130):
            day, prefix = self.choice(DAYS), self.choice(["mcc_", "mcc_fix_"])
            account_id = self._mostly(
                self.choice(["11", "22", "2-2", "33"]), "900", "9-01", "notes"
            )
            lines = [
                self._search_line(day, "fix" in prefix)
                for _ in range(self.choice([0, 1, 7]))
            ]
            footer = (
                "Total, --, --, --, --,0.00, --"
                if "fix" in prefix
                else "Total,,,,,,0,0,0"
            )
            lines = self._with_repeats(lines) + self._mostly(
                [footer], [], ["Total,"], [footer, "x"]
            )
            for manager_id in self.sample(["9-00", "901"], self.choice([1, 1, 2])):
                path = f"{march_date(day):%Y%m%d}/{prefix}{manager_id}/{account_id}.csv"
                files[path] = make_search_file(
                    path, *lines, fetched=self.choice([20, 24, 25, 26])
                )
        return [line for lines in files.values() for line in lines]

    def _insight(self, seq: int) -> dict:
        def generate_actions() -> list | None:
            action_types = [
                "link_click",
                "link_click",
                "video_view",
                "mobile_app_install",
                "like",
                None,
            ]
            entries = [
                (action_type, self._count())
                for action_type in self.sample(action_types, self.randint(0, 5))
            ]
            return self._mostly(actions(*entries), None, [None])

        day = self.choice(DAYS)
        (fields,) = self._draw(
            1,
            account_id=["s1", "s1", "s1", "s2", "s3"],
            campaign_id=CAMPAIGNS,
            campaign_name=[
                "p_andr",
                "p_IOS_ReTargeting",
                "p_android",
                "p_",
                "plain",
                None,
            ],
            adset_id=["set1", "set1", None],
            ad_id=ADS,
            country=COUNTRIES,
            delivery_info=["active", "limited", "Active", "completed", None],
            fetched_at=[
                march_timestamp(20),
                march_timestamp(25, seconds=-1),
                march_timestamp(25),
                march_timestamp(27),
            ],
        )
        metrics = {"spend": self._amount(), "impressions": self._count()}
        action_lists = {
            "actions": generate_actions(),
            "unique_actions": generate_actions(),
        }
        return make_insight(
            seq,
            day,
            date_start=self._day_text(day),
            **fields,
            **metrics,
            **action_lists,
        )

    def _response(self, response_id: int) -> dict:
        campaign_id = self.choice(["c1", "c2", "c3", None, None])
        if campaign_id:
            metrics = dict.fromkeys(
                ("impressions", "swipes", "total_installs"), [0, 7, 2000, None]
            )
            buckets = self._draw(
                self.choice([0, 1, 1, 3]), spend=[0, 3_500_000, None], **metrics
            )
            valid_body = make_campaign_stats(*buckets)
        else:
            specs = [
                {"ios_app_id": "007"},
                {"android_app_url": '"quoted"', "extra": [1]},
                None,
            ]
            fields = {"id": CAMPAIGNS, "name": STORY_NAMES, "status": ["ON", None]}
            entries = self._draw(self.randint(0, 5), **fields, measurement_spec=specs)
            valid_body = make_campaign_list(*entries)
        time_zones = [
            "Asia/Shanghai",
            "America/Los_Angeles",
            "America/Los_Angeles or Asia/Shanghai",
        ]
        error_code = self.choice(["E1008", "E1008", "E1"])
        error_body = make_story_error(error_code, self.choice([*time_zones, "?", None]))
        text = json.dumps(valid_body)
        body = self._mostly(
            valid_body, None, "", text[:-1], f"[{text}]", f"{text} x", "{}", "null"
        )
        body = error_body if self.random() < 0.15 else body
        return make_story_response(
            response_id, self.choice(DAYS), body, campaign_id, self.choice("tu")
        )

    def _event(self, event_id: int) -> dict:
        day = self.choice([2, 3, 3, 4, 9, 10, 17, 33])
        seconds = self.choice([0, 0, 0, 1, 9, 10, -1])
        ts = march_timestamp(day, self.choice([0, 0, 8]), self._mostly(seconds, 0.5))
        (fields,) = self._draw(
            1,
            ad_id=[*(f"ad{n}" for n in range(1, 12)), None],
            channel=["feed", "start", "lost", "Feed", None],
            partner=["agency", None],
            country=["US", "us", None],
            platform=["android", "ios", None],
            cost_micros=[0, 250_000, 1_000_000, -5, None],
            conversion_name=NAMES,
            revenue=[Decimal("19.99"), Decimal("150"), Decimal("-19.99"), None],
        )
        user_id = self._mostly(self.choice([1, 2, *self.sample(range(200), 4)]), None)
        event = make_event(event_id, self.choice(EVENT_TYPES), ts, user_id, **fields)
        delay = march_timestamp(
            0, seconds=self.choice([0, 0, 3600, 3601, 40 * 86400])
        ) - march_timestamp(0)
        return {**event, "received_at": ts + delay}

    def _catalog_ad(self, ad_id: str) -> dict:
        (fields,) = self._draw(
            1,
            campaign_name=TEXTS,
            budget=[1_000_000, 2_500_000, 0, None],
            network=["search", "social"],
            media_source=["net", "Net", "organic", "夜", None],
            time_zone=ZONES,
        )
        return make_catalog_ad(ad_id, self.choice(["c1", "c2", "c3", "c4"]), **fields)

    def _listing_entry(self, seq: int) -> dict:
        def generate_account_id() -> str:
            return self.choice(["9{:02}", "9-{:02}"]).format(self.randrange(28))

        manager_id = generate_account_id() if self.random() < 0.7 else None
        (fields,) = self._draw(1, mcc=["9-00", "900", "901"], name=TEXTS)
        return {
            "seq": seq,
            "account_id": generate_account_id(),
            "manager_id": manager_id,
            **fields,
        }
