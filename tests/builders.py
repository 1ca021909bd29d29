"""Builders for small test feeds. All names, ids and figures in the tests are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from adtally.schemas import ACTION_LIST, FEEDS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(12,2)": pa.decimal128(12, 2),
    ACTION_LIST: pa.list_(
        pa.struct({"action_type": pa.string(), "value": pa.string()})
    ),
}


def write_feed(path: Path, feed: str, rows: Iterable[Mapping]) -> None:
    """Write rows to a single Parquet file with the feed's schema. Omitted columns are null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in FEEDS[feed].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_feeds(folder: Path, **rows: Iterable[Mapping]) -> str:
    """Write every feed to `folder` and return its path. Omitted feeds are empty."""
    assert rows.keys() <= FEEDS.keys()
    for feed in FEEDS:
        write_feed(folder / f"{feed}.parquet", feed, rows.get(feed, []))
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def march_date(day: int) -> date:
    """Return the date `day` days after 2024-02-29, so 1 is March 1."""
    return date(2024, 2, 29) + timedelta(days=day)


def march_timestamp(day: int, hours: float = 0, seconds: float = 0) -> datetime:
    """Return the timestamp at the given offset from midnight UTC on `march_date(day)`."""
    return datetime(2024, 2, 29, tzinfo=UTC) + timedelta(
        days=day, hours=hours, seconds=seconds
    )


def make_download(
    fetched: int, from_day: int, to_day: int, *rows: Mapping, platform: str = "android"
) -> list[dict]:
    """Build one provider download. An empty download is a single row of request metadata."""
    request = {
        "fetched_at": march_timestamp(fetched),
        "platform": platform,
        "from_day": march_date(from_day),
        "to_day": march_date(to_day),
    }
    return [{**request, **row} for row in rows or [{}]]


def installs(day: int, count: object, **fields: object) -> dict:
    """Build an install count row for either provider report."""
    return {"install_time": str(march_date(day)), "installs": str(count), **fields}


def make_search_file(path: str, *lines: str, fetched: int = 20) -> list[dict]:
    """Build a search report with a title and a header, followed by the given lines."""
    return [
        {
            "path": path,
            "line_no": line_no,
            "line": line,
            "fetched_at": march_timestamp(fetched),
        }
        for line_no, line in enumerate(
            ['"A report, daily"', "Day,Campaign ID", *lines], start=1
        )
    ]


def actions(*entries: tuple[str | None, str | None]) -> list[dict]:
    """Build an action list from (type, value) pairs."""
    return [
        {"action_type": action_type, "value": value} for action_type, value in entries
    ]


def make_insight(seq: int, day: int, **fields: object) -> dict:
    """Build a valid social insight record for account `s1`."""
    return {
        "seq": seq,
        "fetched_at": march_timestamp(day + 1),
        "account_id": "s1",
        "campaign_id": "c1",
        "campaign_name": "promo_ANDR_x",
        "adset_id": "set1",
        "ad_id": "ad1",
        "date_start": str(march_date(day)),
        "country": "US",
        "spend": "1",
        "impressions": "100",
        **fields,
    }


def on_roster(
    account_id: str | None, start_day: int | None = -60, end_day: int | None = 60
) -> dict:
    """Build a roster interval that covers the whole reporting period by default."""
    start_date, end_date = (
        None if day is None else march_date(day) for day in (start_day, end_day)
    )
    return {"account_id": account_id, "start_date": start_date, "end_date": end_date}


def make_story_response(
    response_id: int,
    day: int,
    body: object,
    campaign: str | None = None,
    account_id: str = "t1",
) -> dict:
    """Build a stats response, or a campaign list if `campaign` is unset. Dict bodies become JSON."""
    return {
        "response_id": response_id,
        "fetched_at": march_timestamp(day + 1),
        "endpoint": "stats" if campaign else "campaigns",
        "start_day": march_date(day),
        "end_day": march_date(day + 1),
        "ad_account_id": account_id,
        "campaign_id": campaign,
        "body": (
            json.dumps(body, ensure_ascii=False) if isinstance(body, dict) else body
        ),
    }


def make_campaign_list(*campaigns: Mapping) -> dict:
    """Build the body of a successful campaign list response."""
    return {
        "request_status": "SUCCESS",
        "campaigns": [{"campaign": campaign} for campaign in campaigns],
    }


def make_campaign_stats(*buckets: Mapping) -> dict:
    """Build the body of a successful stats response with one time series."""
    series = {"timeseries": [{"stats": bucket} for bucket in buckets]}
    return {
        "request_status": "SUCCESS",
        "timeseries_stats": [{"timeseries_stat": series}],
    }


def make_story_error(code: str, message: str | None) -> dict:
    """Build the body of an error response."""
    return {"request_status": "ERROR", "error_code": code, "debug_message": message}


def make_event(
    event_id: int, event_type: str, ts: datetime, user: int | None, **fields: object
) -> dict:
    """Build an event with no ingestion delay."""
    base_fields = {
        "event_id": event_id,
        "event_type": event_type,
        "ts": ts,
        "received_at": ts,
    }
    return {**base_fields, "user_id": user, **fields}


def make_catalog_ad(ad: str, campaign: str, **fields: object) -> dict:
    """Build a catalog row for a social ad."""
    parent_ids = {
        "campaign_id": campaign,
        "adset_id": f"{campaign}-set",
        "account_id": "s1",
    }
    return {"ad_id": ad, **parent_ids, "network": "social", **fields}
