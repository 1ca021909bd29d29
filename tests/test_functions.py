"""Unit tests for column expressions and date ranges, using hand-written inputs."""

from __future__ import annotations

import csv
import io
from datetime import UTC, date, datetime
from decimal import Decimal
from functools import partial

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, transform

from adtally import DayRange
from adtally.functions import actions, calendar, codes, money, names, parsing
from adtally.schemas import ACTION_LIST
from tests import builders
from tests.builders import march_date

JUNE_17 = date(2018, 6, 17)


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = spark.createDataFrame(pa.table({"value": list(values)}), f"value {data_type}")
    return df.select(column_fn(col("value"))).toArrow().column(0).to_pylist()


def assert_maps(spark, column_fn, expected: dict, data_type="string") -> None:
    assert (
        dict(
            zip(expected, evaluate(spark, column_fn, expected, data_type), strict=True)
        )
        == expected
    )


def test_normalize_day_parses_supported_formats_ignoring_offsets(spark):
    date_strings = [
        "2018-06-17",
        "2018/6/17",
        "2018/06/17 0:00",
        "20180617",
        "Jun 17, 2018",
    ]
    with_offsets = ["2018-06-17T23:30:00-07:00", "2018-06-17 00:00:00+08:00"]
    assert_maps(
        spark,
        parsing.normalize_day,
        dict.fromkeys(date_strings + with_offsets, JUNE_17),
    )


def test_normalize_day_returns_null_for_invalid_dates(spark):
    invalid_dates = [
        "2023-02-29",
        "2023/2/29",
        "20230229",
        "Feb 29, 2023",
        "Foo 1, 2024",
        "0000-01-01",
    ]
    malformed = [
        "junk",
        "2018",
        "2018-06",
        "17.06.2018",
        " 2018-06-17",
        "2018-06-17\n",
        "",
        None,
    ]
    assert_maps(spark, parsing.normalize_day, dict.fromkeys(invalid_dates + malformed))


def test_count_parsing_accepts_only_ascii_digits(spark):
    invalid_counts = [
        "9" * 16,
        "2.5",
        "1,204",
        "-1",
        "+1",
        " 1",
        "1\n",
        "N/A",
        "٣",
        "",
        None,
    ]
    expected = {"0": 0, "007": 7, "9" * 15: 10**15 - 1, **dict.fromkeys(invalid_counts)}
    assert_maps(
        spark, lambda text: parsing.parse_number(text, parsing.COUNT_TYPE), expected
    )


def test_amount_parsing_preserves_precision(spark):
    valid_amounts = ["-3.25", "999999999999.999999", "0.000001", "12"]
    expected = {text: Decimal(text) for text in valid_amounts} | dict.fromkeys(
        ["1.", ".5", "0.1234567"]
    )
    assert_maps(
        spark, lambda text: parsing.parse_number(text, parsing.AMOUNT_TYPE), expected
    )


def test_cast_field_converts_only_empty_strings_to_null(spark):
    expected = {
        "": None,
        None: None,
        **{text: text for text in ("NA", "None", "null", " ")},
    }
    assert_maps(spark, lambda text: parsing.cast_field(text, "string"), expected)


def csv_fields(line):
    return transform(parsing.split_csv_line(line), parsing.undouble_quotes)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.text('a ,"\\夜\n', max_size=5), min_size=1), min_size=10))
def test_csv_fields_round_trip(spark, records):
    lines = []
    for fields in records:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    assert evaluate(spark, csv_fields, lines) == records


def test_csv_parsing_returns_null_for_malformed_quoting(spark):
    assert_maps(spark, csv_fields, dict.fromkeys(['a,"b', 'a,b"c', '"a"b,c', '"a""']))


def test_csv_parsing_handles_very_long_quoted_field(spark):
    field = 'x",' * 100_000
    line = 'a,"' + field.replace('"', '""') + '"'
    assert evaluate(spark, csv_fields, [line]) == [["a", field]]


def test_country_is_third_token_of_search_campaign_name(spark):
    expected = {
        "a-b-TH-c": "TH",
        "a-b-": "",
        "a-b": "UNKOWN",
        "plain": "UNKOWN",
        None: "UNKOWN",
    }
    assert_maps(spark, names.country_from_name, expected)


def test_platform_is_second_token_of_social_campaign_name(spark):
    assert_maps(
        spark, names.platform_from_name, {"p_andr_US": 0, "p_IOS": 1, "p_android": 2}
    )
    assert_maps(
        spark, names.has_platform_token, {"p_": True, "plain": False, None: False}
    )


def test_story_campaign_name_parses_fully_or_defaults_to_unknown(spark):
    expected = {
        "p_ios_US_42_c7_more": ["IOS", "US", "42", "c7"],
        "____": [""] * 4,
        "p_ios_US_42": ["UNKNOWN"] * 4,
        None: ["UNKNOWN"] * 4,
    }
    assert_maps(
        spark, lambda name: array(*names.parse_campaign_name(name).values()), expected
    )


def test_retargeting_ignores_case(spark):
    expected = {"x_ReTargeting": "TRUE", "x": "FALSE", None: "FALSE"}
    assert_maps(spark, names.retargeting_flag, expected)


def test_codes_and_labels(spark):
    assert_maps(spark, codes.platform_code, {"android": 0, "ios": 1, "iOS": 2, None: 2})
    assert_maps(
        spark, lambda name: codes.platform_code(name, {"tv": 7}, 3), {"tv": 7, "ios": 3}
    )
    assert_maps(
        spark,
        codes.platform_label,
        {0: "Android", 1: "iOS", 2: "iOS", None: "iOS"},
        "int",
    )
    assert_maps(
        spark, codes.normalize_country, {"UK": "GB", "uk": "GB", "us": "us", None: None}
    )
    assert_maps(spark, codes.normalize_account_id, {"100-000-0017": "1000000017"})
    assert_maps(spark, codes.normalize_account_id, {1000000017: "1000000017"}, "bigint")


def test_action_count_uses_last_matching_entry(spark):
    action_lists = [
        builders.actions(("link_click", "1"), ("link_click", "7"), ("like", "9")),
        builders.actions(("link_click", "1"), ("link_click", "N/A")),
        builders.actions(("like", "9"), (None, "3")),
        [],
        None,
    ]
    count_clicks = partial(actions.action_count, action_type="link_click")
    assert evaluate(spark, count_clicks, action_lists, ACTION_LIST) == [7, 0, 0, 0, 0]


def test_micros_to_units_preserves_precision(spark):
    expected = {
        1: Decimal("0.000001"),
        2**63 - 1: Decimal("9223372036854.775807"),
        None: None,
    }
    assert_maps(spark, money.micros_to_units, expected, "bigint")


def test_unit_costs_are_zero_for_zero_denominator(spark):
    spend = lit(Decimal("3.5"))
    assert_maps(
        spark,
        lambda n: money.ecpm(spend, n),
        {2000: 1.75, 0: 0.0, None: None},
        "bigint",
    )
    assert_maps(
        spark,
        lambda n: money.per_unit(spend, n),
        {7: 0.5, 0: 0.0, None: None},
        "bigint",
    )


def test_local_day_bounds_handle_dst_transitions(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Kolkata"})

    def get_day_bounds(day):
        return array(
            *calendar.local_day_bounds(day, lit("America/Los_Angeles")).values()
        )

    def utc(*parts):
        return datetime(2024, *parts, tzinfo=UTC)

    expected = {
        date(2024, 1, 15): [utc(1, 15, 8), utc(1, 16, 8)],
        date(2024, 3, 10): [utc(3, 10, 8), utc(3, 11, 7)],
        date(2024, 11, 3): [utc(11, 3, 7), utc(11, 4, 8)],
    }
    assert_maps(spark, get_day_bounds, expected, "date")


def test_non_iana_time_zones_fall_back_to_default(spark):
    invalid_zones = [
        "Mars/Olympus",
        "asia/shanghai",
        "PST",
        "+08:00",
        "Factory",
        "UTC,GMT",
        "",
        None,
    ]
    expected = {"Asia/Shanghai": "Asia/Shanghai", "UTC": "UTC"}
    expected |= dict.fromkeys(invalid_zones, calendar.DEFAULT_ZONE)
    assert_maps(spark, lambda zone: calendar.zone_or_default(spark, zone), expected)


def test_day_range_rejects_reversed_bounds():
    with pytest.raises(ValueError, match="reversed"):
        DayRange(march_date(2), march_date(1))


def test_lookback_and_lag():
    assert DayRange.lookback(march_date(31)) == DayRange(march_date(1), march_date(31))
    assert DayRange(march_date(1), march_date(31)).lagged() == DayRange(
        march_date(0), march_date(30)
    )
