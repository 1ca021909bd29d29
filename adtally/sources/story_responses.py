"""Reader for the story network's stored JSON API responses: campaign lists and campaign statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    isnotnull,
    json_array_length,
    lit,
    posexplode,
    regexp_extract,
    when,
)

from adtally import schemas
from adtally.operators.frames import with_column_evaluated_once
from adtally.operators.latest import get_latest_per_key
from adtally.operators.verdicts import filter_accepted, with_verdict

_ENVELOPE = (
    "request_status string, error_code string, debug_message string, unparsed string"
)
_STRICT_JSON = {
    "columnNameOfCorruptRecord": "unparsed",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_CAMPAIGN_LIST = """
    campaigns array<struct<campaign: struct<
        id: string, ad_account_id: string, name: string, status: string, objective: string,
        start_time: string, created_at: string, updated_at: string,
        measurement_spec: struct<android_app_url: string, ios_app_id: string>>>>
"""
_CAMPAIGN_STATS = """
    timeseries_stats array<struct<timeseries_stat: struct<timeseries: array<struct<stats: struct<
        impressions: bigint, swipes: bigint, total_installs: bigint, spend: bigint>>>>>>
"""


def read_response_files(spark: SparkSession, root: str) -> DataFrame:
    """Read one file per response as the `story_responses` feed.

    The path encodes the request: `<start day>_<end day>/<account>/<resource>.<response id>.json`,
    where `resource` is `campaigns` or the ID of the campaign whose statistics were requested.
    `fetched_at` is the file's modification time.
    """
    path_pattern = r"([\d-]+)_([\d-]+)/([^/]+)/([^/]+)\.(\d+)\.json\z"
    files = spark.read.text(f"{root}/*_*/*/*.*.json", wholetext=True)
    start_day, end_day, account_id, resource, response_id = (
        regexp_extract("_metadata.file_path", path_pattern, group)
        for group in range(1, 6)
    )
    columns = {
        "response_id": response_id.cast("bigint"),
        "fetched_at": col("_metadata.file_modification_time"),
        "endpoint": when(resource == "campaigns", resource).otherwise("stats"),
        "start_day": start_day.cast("date"),
        "end_day": end_day.cast("date"),
        "ad_account_id": account_id,
        "campaign_id": when(resource != "campaigns", resource),
        "body": col("value"),
    }
    responses = files.filter(
        col("_metadata.file_path").rlike(path_pattern)
    ).withColumns(columns)
    return responses.select(*schemas.FEEDS["story_responses"])


def _is_single_json_value(text: Column) -> Column:
    """Return true if no content follows the first JSON value, which `from_json` does not check."""
    return json_array_length(concat(lit("["), text, lit(",0]"))).eqNullSafe(2)


def judge_responses(responses: DataFrame) -> DataFrame:
    """Validate responses, adding the parsed `envelope` (status, error code, message) and a `verdict`."""
    parsed = with_column_evaluated_once(
        responses, "envelope", from_json("body", _ENVELOPE, _STRICT_JSON)
    )
    return with_verdict(
        parsed,
        bad_json=isnotnull("envelope.unparsed") | ~_is_single_json_value(col("body")),
        failed=~col("envelope.request_status").eqNullSafe("SUCCESS"),
    )


def extract_listed_campaigns(validated: DataFrame) -> DataFrame:
    """Extract campaigns from the latest valid list response per account and `day`.

    Campaigns are deduplicated per day, keeping the last entry of the latest response.
    """
    list_responses = (
        filter_accepted(validated)
        .filter("endpoint = 'campaigns'")
        .selectExpr("start_day AS day", "ad_account_id", "response_id", "body")
    )
    entries = get_latest_per_key(
        list_responses, ["day", "ad_account_id"], ["response_id"]
    ).select(
        "day",
        "response_id",
        posexplode(from_json("body", _CAMPAIGN_LIST)["campaigns"]).alias(
            "place", "entry"
        ),
    )
    campaigns = (
        entries.select("day", "response_id", "place", "entry.campaign.*")
        .select("*", "measurement_spec.*")
        .drop("measurement_spec")
        .withColumnsRenamed({"id": "campaign_id", "start_time": "campaign_start_time"})
        .filter(isnotnull("campaign_id"))
    )
    order_columns = ["response_id", "place"]
    return get_latest_per_key(campaigns, ["day", "campaign_id"], order_columns).drop(
        *order_columns
    )


def extract_campaign_series(validated: DataFrame) -> DataFrame:
    """Extract the daily `buckets` of the first time series in each valid statistics response."""
    series = get(from_json("body", _CAMPAIGN_STATS)["timeseries_stats"], 0)
    stats = filter_accepted(validated).filter(
        "endpoint = 'stats' AND campaign_id IS NOT NULL"
    )
    parsed = with_column_evaluated_once(
        stats, "buckets", series["timeseries_stat"]["timeseries"]
    )
    return parsed.select("campaign_id", "start_day", "response_id", "buckets")
