"""Tests for reading feeds from raw files, using synthetic valid and malformed inputs."""

from __future__ import annotations

import csv
import json
import re
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException

from adtally import DayRange
from adtally.plans.attribution import load_attribution
from adtally.plans.report_files import refused_files, with_report_files
from adtally.plans.retention import retention_rows
from adtally.plans.social import social_rows
from adtally.plans.story import story_rows
from adtally.schemas import MALFORMED_PREFIX
from adtally.sources.feeds import Feeds
from adtally.sources.provider_csv import CSV_HEADERS, read_report_csv, get_report_fields
from adtally.sources.search_reports import read_report_tree
from adtally.sources.social_insights import read_insights_json
from adtally.sources.story_responses import read_response_files
from adtally.sources.tsv import read_typed_tsv, write_tsv
from tests.builders import (
    make_insight,
    installs,
    march_date,
    on_roster,
    collect_sorted_rows,
)
from tests.compare import assert_same_rows

ADS = "attribution_reports"
COHORTS = "retention_reports"
TINY_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "2000",
    "spark.sql.files.openCostInBytes": "0",
}


def write_text(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8", newline="")


def write_download(
    root: Path, feed: str, hour: int, *records: dict, headings=None, encoding="utf-8"
) -> None:
    request_path = "platform=ios/from_day=2024-03-01/to_day=2024-03-02"
    folder = root / request_path / f"fetched_at=2024-03-05T{hour:02}%3A00%3A00Z"
    folder.mkdir(parents=True)
    fields = get_report_fields(feed)
    with open(folder / "report.csv", "w", newline="", encoding=encoding) as file:
        csv.writer(file).writerow(headings or [CSV_HEADERS[name] for name in fields])
        csv.DictWriter(file, fields).writerows(records)


@pytest.mark.parametrize("extra", ["one line", "two\nlines", 'a\r\n\n"b"\rc\n'])
def test_provider_csv_preserves_text_values(spark, tmp_path, extra):
    texts = [
        "NA",
        "None",
        " padded ",
        'say "hi", twice',
        "back\\slash\\",
        "#1",
        "夜市🎉",
        extra,
    ]
    records = [
        installs(1, 1, ad_name=text, ad_id="99999999999999999") for text in texts
    ]
    write_download(tmp_path, ADS, 9, *records, installs(1, 1), encoding="utf-8-sig")
    df = read_report_csv(spark, str(tmp_path), ADS).rows
    expected = [(None, None), *((text, "99999999999999999") for text in sorted(texts))]
    assert collect_sorted_rows(df, "ad_name", "ad_id") == expected


def test_large_provider_file_is_split_across_partitions(spark, configure, tmp_path):
    configure(TINY_SPLITS_CONF)
    write_download(tmp_path, ADS, 9, *(installs(1, count) for count in range(500)))
    df = read_report_csv(spark, str(tmp_path), ADS).rows
    assert sorted(int(row.installs) for row in df.collect()) == list(range(500))
    assert df.selectExpr("spark_partition_id()").distinct().count() > 3


def test_shuffle_partitions_scale_with_multiline_record_count(
    spark, configure, tmp_path, written_plans
):
    configure({**TINY_SPLITS_CONF, "spark.adtally.taskBytes": "2000"})
    max_partition_counts = []
    for count in (150, 450):
        names = [f"ad {i}" + "\nmore" * (i % 4) for i in range(count)]
        folder = tmp_path / str(count)
        write_download(
            folder, ADS, 9, *(installs(1, 1, ad_name=name) for name in names)
        )
        df = read_report_csv(spark, str(folder), ADS).rows
        assert collect_sorted_rows(df, "ad_name") == [(name,) for name in sorted(names)]
        partition_counts = re.findall(
            r"Exchange \w+\(.*, (\d+)\), ", "".join(written_plans)
        )
        max_partition_counts.append(max(map(int, partition_counts)))
    assert max_partition_counts[1] >= 2.5 * max_partition_counts[0]


def test_header_detection_does_not_sort(spark, tmp_path, written_plans):
    write_download(tmp_path, ADS, 9, installs(1, 1))
    assert collect_sorted_rows(
        read_report_csv(spark, str(tmp_path), ADS).rows, "installs"
    ) == [("1",)]
    assert written_plans and not any("Sort" in plan for plan in written_plans)


def test_parses_very_long_multiline_quoted_value(spark, tmp_path):
    names = ["\n".join(map(str, range(40_000))), "after", "two\nlines"]
    write_download(tmp_path, ADS, 9, *(installs(1, 1, ad_name=name) for name in names))
    df = read_report_csv(spark, str(tmp_path), ADS).rows
    assert collect_sorted_rows(df, "ad_name") == [(name,) for name in names]


def test_header_mismatch_rejects_file_and_preserves_existing_rows(
    make_feeds, warehouse, tmp_path
):
    header = [CSV_HEADERS[name] for name in get_report_fields(ADS)]
    invalid_headers = [
        [*header[:-1], "Clicks"],
        header[::-1],
        header[:-1],
        [*header, "Extra"],
    ]
    folder = tmp_path / "downloads"
    write_download(folder, ADS, 1, installs(1, 5))
    for hour, headings in enumerate(invalid_headers, start=2):
        write_download(folder, ADS, hour, installs(1, 99), headings=headings)
    for _ in range(2):
        load_attribution(
            with_report_files(make_feeds(), warehouse, ADS, str(folder)), warehouse
        )
        stored = collect_sorted_rows(
            warehouse.attribution_ads.read(), "stats_day", "platform", "installs"
        )
        assert stored == [(march_date(1), 1, 5)]
        rejected = collect_sorted_rows(refused_files(warehouse).read(), "header")
        assert rejected == sorted((",".join(headings),) for headings in invalid_headers)


def test_header_only_file_is_an_empty_download(spark, make_feeds, tmp_path):
    folder = tmp_path / "downloads"
    write_download(folder, COHORTS, 1, installs(1, 5))
    write_download(folder, COHORTS, 2)
    df = read_report_csv(spark, str(folder), COHORTS).rows
    assert collect_sorted_rows(df, "installs") == [(None,), ("5",)]
    assert retention_rows(make_feeds().using(retention_reports=df)).isEmpty()


def append_text(root: Path, hour: int, text: str) -> None:
    (path,) = root.glob(f"*/*/*/*T{hour:02}*/report.csv")
    path.write_bytes(path.read_bytes() + text.encode())


def ad_line(name: str = "ad", count: str = "3") -> str:
    return f"2024-03-01,net,c,1,s,2,{name},3,feed,{count},1,0,0,0,0,1,1,99.5\n"


def test_malformed_records_are_quarantined_without_shifting_columns(
    make_feeds, warehouse, tmp_path
):
    folder = tmp_path / "downloads"
    write_download(folder, ADS, 1)
    malformed = [
        ad_line(count="1,204"),
        ad_line()[:34] + "\n",
        "2024-03-01\n",
        ad_line('a"b"c'),
    ]
    append_text(
        folder, 1, "".join([ad_line(), *malformed, ad_line('"two\nlines"', "4")])
    )
    load_attribution(
        with_report_files(make_feeds(), warehouse, ADS, str(folder)), warehouse
    )
    stored = collect_sorted_rows(
        warehouse.attribution_ads.read(), "installs", "revenue"
    )
    assert stored == [(3, Decimal("99.5")), (4, Decimal("99.5"))]
    quarantined = collect_sorted_rows(
        warehouse.quarantine(ADS).read(), "verdict", "install_time"
    )
    assert quarantined == sorted(
        ("bad_layout", MALFORMED_PREFIX + line.strip()) for line in malformed
    )


def test_unclosed_quote_rejects_file_and_preserves_existing_rows(
    make_feeds, warehouse, tmp_path
):
    folder = tmp_path / "downloads"
    write_download(folder, ADS, 1, installs(1, 15))
    write_download(folder, ADS, 2)
    append_text(folder, 2, ad_line() + ad_line('"unclosed') + ad_line() * 3)
    load_attribution(
        with_report_files(make_feeds(), warehouse, ADS, str(folder)), warehouse
    )
    assert collect_sorted_rows(warehouse.attribution_ads.read(), "installs") == [(15,)]
    assert collect_sorted_rows(refused_files(warehouse).read(), "reason") == [
        ("unclosed_quote",)
    ]


def test_header_followed_by_blank_lines_is_an_empty_download(
    spark, make_feeds, tmp_path
):
    folder = tmp_path / "downloads"
    write_download(folder, COHORTS, 1, installs(1, 5))
    write_download(folder, COHORTS, 2)
    append_text(folder, 2, "\r\n \n")
    df = read_report_csv(spark, str(folder), COHORTS).rows
    assert retention_rows(make_feeds().using(retention_reports=df)).isEmpty()


def test_search_reports_are_read_with_paths_and_line_numbers(
    spark, configure, messy_rows, tmp_path
):
    configure(TINY_SPLITS_CONF)
    lines_by_path = {
        "20240301/mcc_1/2.csv": [f"a long file, line {number}" for number in range(900)]
    }
    for row in messy_rows["search_report_lines"]:
        lines_by_path.setdefault(row["path"], []).append(row["line"])
    for path, lines in lines_by_path.items():
        write_text(tmp_path / path, "".join(f"{line}\r\n" for line in lines))
    expected = [
        (path, line_no, line)
        for path, lines in sorted(lines_by_path.items())
        for line_no, line in enumerate(lines, start=1)
    ]
    assert (
        collect_sorted_rows(
            read_report_tree(spark, str(tmp_path)), "path", "line_no", "line"
        )
        == expected
    )


def test_insights_json_accepts_missing_keys_and_numeric_values(
    spark, make_feeds, tmp_path
):
    record = make_insight(
        1, 1, fetched_at="2024-03-02T08:00:00Z", ad_id=99999999999999999, spend=2.5
    )
    write_text(
        tmp_path / "insights" / "day.json", json.dumps({**record, "unknown": [1]})
    )
    insights_df = read_insights_json(spark, str(tmp_path / "insights"))
    feeds = make_feeds(account_roster=[on_roster("s1")]).using(
        social_insights=insights_df
    )
    social_df = social_rows(feeds, DayRange(march_date(1), march_date(1)))
    assert collect_sorted_rows(social_df, "ad_id", "spend", "action_link_click") == [
        ("99999999999999999", Decimal("2.5"), 0)
    ]


def test_insights_json_raises_on_malformed_record(spark, tmp_path):
    write_text(tmp_path / "day.json", '{"seq": 1, "account_')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_insights_json(spark, str(tmp_path)).collect()


def test_story_response_files_and_table_produce_same_rows(
    spark, messy_rows, messy_dir, tmp_path
):
    for response in messy_rows["story_responses"]:
        filename = (
            f"{response['campaign_id'] or 'campaigns'}.{response['response_id']}.json"
        )
        folder = "{start_day}_{end_day}/{ad_account_id}".format(**response)
        write_text(tmp_path / folder / filename, response["body"] or "")
    feeds = Feeds(spark, messy_dir)
    file_feeds = feeds.using(story_responses=read_response_files(spark, str(tmp_path)))
    assert_same_rows(story_rows(file_feeds), story_rows(feeds))


def test_tsv_round_trip_preserves_values(spark, tmp_path):
    tokens = [
        "",
        "\\",
        "N",
        "t",
        "\t",
        "\n",
        "\r",
        '"',
        " ",
        "\N{BYTE ORDER MARK}",
        "夜",
    ]
    texts = [None, *sorted({"".join(parts) for parts in product(tokens, repeat=3)})]
    rows = [(text, 1 / (i + 3), text, march_date(1)) for i, text in enumerate(texts)]
    rows.append(("\N{BYTE ORDER MARK}starts a file", None, "", march_date(2)))
    schema = {"first": "string", "ratio": "double", "last": "string", "day": "date"}
    df = spark.createDataFrame(
        rows, "first string, ratio double, last string, day date"
    )
    write_tsv(df, str(tmp_path), "day")
    assert collect_sorted_rows(
        read_typed_tsv(spark, str(tmp_path), schema, "day")
    ) == collect_sorted_rows(df)


def test_tsv_raises_on_field_count_mismatch(spark, tmp_path):
    write_text(tmp_path / "day=2024-03-01" / "part.txt", "a\tb\tc\n")
    schema = {"x": "string", "y": "string", "day": "date"}
    df = read_typed_tsv(spark, str(tmp_path), schema, "day")
    with pytest.raises(SparkRuntimeException, match="expected 2 fields"):
        df.collect()


def test_require_columns_raises_on_missing_column(spark, tmp_path):
    spark.sql("SELECT 'a' AS account_id, 'b' AS code").write.parquet(
        f"{tmp_path}/account_codes.parquet"
    )
    with pytest.raises(
        ValueError, match="account_codes lacks the columns media_source"
    ):
        Feeds(spark, str(tmp_path)).require_columns("account_codes")


def test_feed_override_rejects_unknown_name(spark, make_feeds):
    with pytest.raises(ValueError, match="ad_event"):
        make_feeds().using(ad_event=spark.range(1))
