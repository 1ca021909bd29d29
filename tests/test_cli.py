"""End-to-end CLI tests, from argument parsing to output files."""

from __future__ import annotations

from pathlib import Path

import pytest

from adtally import DayRange
from adtally.cli import main, resolve_date_range
from adtally.jobs import discover_jobs
from tests.builders import (
    make_insight,
    march_date,
    on_roster,
    collect_sorted_rows,
    make_search_file,
)


def test_default_date_ranges():
    assert resolve_date_range("search", None, march_date(31)) == DayRange(
        march_date(31), march_date(31)
    )
    assert resolve_date_range("retention", None, march_date(31)) == DayRange(
        march_date(1), march_date(31)
    )
    with pytest.raises(ValueError, match="reversed"):
        resolve_date_range("all", march_date(2), march_date(1))


def test_load_from_raw_directory(make_feeds, warehouse, tmp_path):
    report_path = tmp_path / "raw" / "20240301" / "mcc_9" / "1.csv"
    report_path.parent.mkdir(parents=True)
    report_path.write_text(
        'Title\nHeader\n2024-03-01,c,"a-b, c-TH",on,Shop,1,2,3,4000000\nTotal,\n'
    )
    path_args = ["--feeds", make_feeds().folder, "--warehouse", warehouse.root]
    raw_args = ["--raw", f"search_report_lines={tmp_path / 'raw'}"]
    main(
        [
            "load",
            *path_args,
            *raw_args,
            "--mode",
            "search",
            "--last",
            "2024-03-01",
            "--unique-lookups",
        ]
    )
    assert collect_sorted_rows(
        warehouse.search_campaigns.read(), "country", "cost"
    ) == [("TH", 4)]


def test_ingest_loads_only_deliveries_fetched_since_cutoff(make_feeds, warehouse):
    line = "2024-03-09,c,name,on,Shop,1,2,3,4000000"
    feeds = make_feeds(
        social_insights=[
            make_insight(1, 9),
            make_insight(2, 1, date_start="unreadable and long ago"),
        ],
        account_roster=[on_roster("s1")],
        search_report_lines=make_search_file("20240309/mcc_9/88.csv", line),
    )
    common_args = [
        "--feeds",
        feeds.folder,
        "--warehouse",
        warehouse.root,
        "--managers",
        "9",
        "88",
    ]
    season_args = ["--season", "2024-03-01", "2024-03-31"]
    main(["ingest", *common_args, *season_args, "--fetched-since", "2024-03-08"])
    assert collect_sorted_rows(warehouse.unified_ads.read(), "account_id") == [("s1",)]
    assert warehouse.quarantine("social_insights").read().isEmpty()


def test_search_folder_reload_replaces_only_its_own_rows(
    make_feeds, warehouse, tmp_path
):
    common_args = [
        "--feeds",
        make_feeds().folder,
        "--warehouse",
        warehouse.root,
        "--managers",
        "9",
    ]

    def write_and_load(folder: str, *days: object) -> list[tuple]:
        report_path = tmp_path / "raw" / folder / "mcc_9" / "1.csv"
        report_path.parent.mkdir(parents=True, exist_ok=True)
        lines = (f"2024-03-0{day},{folder},name,on,Shop,1,2,3,4\n" for day in days)
        report_path.write_text("".join(["Title\nHeader\n", *lines]))
        main(["search-folder", str(report_path.parents[1]), *common_args])
        return collect_sorted_rows(
            warehouse.search_campaigns.read(), "stats_day", "campaign_id"
        )

    write_and_load("20240301", 1, 2, 3)
    write_and_load("20240302", 2)
    for _ in range(2):
        assert write_and_load("20240301", 1, "x") == [
            (march_date(1), "20240301"),
            (march_date(2), "20240302"),
        ]
        assert warehouse.quarantine("search_report_lines").read().count() == 1


def test_report_writes_parquet_output(spark, messy_dir, tmp_path):
    output_path = str(tmp_path / "accounts")
    main(
        [
            "report",
            "active_social_accounts",
            "--feeds",
            messy_dir,
            "--output",
            output_path,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [
        ("s1",),
        ("s2",),
        ("s4",),
    ]


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(discover_jobs())


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"- `{name}`: " not in readme] == []
