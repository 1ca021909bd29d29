"""Explicit schemas for the feeds, lookups and stored tables. Schema inference is never used.

A schema maps column names to Spark SQL types, in column order. IDs are always strings: they have
up to 17 digits and would lose precision as floating-point numbers.
"""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def texts(*names: str) -> dict[str, str]:
    """Return a schema of string columns."""
    return dict.fromkeys(names, "string")


def counts(*names: str) -> dict[str, str]:
    """Return a schema of bigint columns."""
    return dict.fromkeys(names, "bigint")


RETENTION_AGES = (1, 7, 14, 30)

# Request metadata for the attribution provider. Together, these columns identify one download.
DOWNLOAD = {
    "fetched_at": "timestamp",
    "platform": "string",
    "from_day": "date",
    "to_day": "date",
}

# Lineage columns stored with the provider's report rows: the source download and the streaming
# micro-batch, if any, that delivered that part of it.
PROVENANCE = {
    "fetched_at": "timestamp",
    "requested_platform": "string",
    "from_day": "date",
    "to_day": "date",
    "part": "string",
}

# A record that cannot be split into a report's fields is kept in the first field with this prefix.
MALFORMED_PREFIX = "malformed record: "

# Fetch time per day and platform.
SLICE_FETCH = {"stats_day": "date", "platform": "string", "fetched_at": "timestamp"}

# The fields that follow the install day in the provider's two reports, with their stored types.
ATTRIBUTION_FIELDS = {
    **texts("media_source", "campaign_name", "campaign_id", "adset_name", "adset_id"),
    **texts("ad_name", "ad_id", "channel"),
    **counts("installs", "retention_day_1"),
    **counts("linkd_conn_uniq_user", "linkd_conn_event_counter"),
    **counts("complete_reg_uniq_user", "complete_reg_event_counter"),
    **counts("purchase_uniq_user", "purchase_event_counter"),
    "revenue": "decimal(19,6)",
}
RETENTION_FIELDS = {
    **texts("media_source", "partner", "campaign_name", "country"),
    **counts("installs", "complete_reg_uniq_user", "complete_reg_event_counter"),
    **counts(*(f"retention_day_{age}" for age in RETENTION_AGES)),
}

ACTION_LIST = "array<struct<action_type:string,value:string>>"

FEEDS: dict[str, Schema] = {
    "attribution_reports": {**DOWNLOAD, **texts("install_time", *ATTRIBUTION_FIELDS)},
    "retention_reports": {**DOWNLOAD, **texts("install_time", *RETENTION_FIELDS)},
    "search_report_lines": {
        "path": "string",
        "line_no": "int",
        "line": "string",
        "fetched_at": "timestamp",
    },
    "social_insights": {
        "seq": "bigint",
        "fetched_at": "timestamp",
        **texts("account_id", "account_name", "campaign_id", "campaign_name"),
        **texts("adset_id", "adset_name", "ad_id", "ad_name"),
        **texts(
            "date_start", "country", "delivery_info", "spend", "impressions", "reach"
        ),
        "actions": ACTION_LIST,
        "unique_actions": ACTION_LIST,
    },
    "story_responses": {
        "response_id": "bigint",
        "fetched_at": "timestamp",
        "endpoint": "string",
        "start_day": "date",
        "end_day": "date",
        **texts("ad_account_id", "campaign_id", "body"),
    },
    "ad_events": {
        "event_id": "bigint",
        "ts": "timestamp",
        "received_at": "timestamp",
        "event_type": "string",
        "user_id": "bigint",
        **texts("ad_id", "channel", "partner", "country", "platform"),
        "cost_micros": "bigint",
        "conversion_name": "string",
        "revenue": "decimal(12,2)",
    },
    "ad_catalog": {
        **texts("ad_id", "ad_name", "adset_id", "adset_name"),
        **texts("campaign_id", "campaign_name", "campaign_state"),
        "budget": "bigint",
        **texts("account_id", "account_name", "network", "media_source", "time_zone"),
    },
    "account_listing": {
        "seq": "bigint",
        **texts("mcc", "account_id", "name", "manager_id"),
    },
    "account_codes": texts("account_id", "code", "media_source"),
    "account_platforms": texts("account_id", "platform"),
    "account_roster": {
        "account_id": "string",
        "start_date": "date",
        "end_date": "date",
    },
    "conversion_types": {"conversion_name": "string", "is_cal": "int"},
}

# Key columns that identify one delivery of each report feed.
DELIVERY_KEYS = {
    "attribution_reports": list(DOWNLOAD),
    "retention_reports": list(DOWNLOAD),
    "search_report_lines": ["path", "line_no"],
    "social_insights": ["seq"],
    "story_responses": ["response_id"],
}

ATTRIBUTION_ADS = {"stats_day": "date", **ATTRIBUTION_FIELDS, "platform": "int"}

# `platform` is a string here because subtotal rows use the value 'all'.
RETENTION = {"stats_day": "date", **RETENTION_FIELDS, "platform": "string"}

SEARCH_CAMPAIGN_FIELDS = texts(
    "campaign_id", "campaign_name", "campaign_state", "account_name"
)

# A valid search report line, split into fields. `folder` is the name of its day folder.
SEARCH_LINES = {
    "stats_day": "date",
    "folder": "int",
    **texts("path", "kind", "mcc", "account_id", "verdict"),
    "line_no": "int",
    "fields": "array<string>",
}

# `budget` is in micros per day; `cost` is in currency units.
SEARCH_CAMPAIGNS = {
    "stats_day": "date",
    **SEARCH_CAMPAIGN_FIELDS,
    **counts("budget", "impressions", "clicks"),
    "conversions": "decimal(18,2)",
    "cost": "decimal(19,6)",
    **texts("country", "mcc", "account_id"),
    "platform": "int",
}

SEARCH_CONVERSIONS = {
    "stats_day": "date",
    **SEARCH_CAMPAIGN_FIELDS,
    "conversions": "decimal(18,2)",
    **texts("conversion_name", "mcc"),
}

SOCIAL_KEY = {
    **texts("account_id", "adset_id", "ad_id"),
    "stats_day": "date",
    "country": "string",
    "platform": "int",
    "campaign_id": "string",
}

SOCIAL_ADS = {
    **SOCIAL_KEY,
    **texts("ad_name", "adset_name", "account_name", "campaign_name"),
    "spend": "decimal(19,6)",
    **counts("impressions", "action_video_view", "action_mobile_app_install"),
    **counts("action_link_click", "uniq_action_link_click"),
}

STORY_CAMPAIGNS = {
    **texts(
        "ad_account_id",
        "status",
        "campaign_start_time",
        "name",
        "created_at",
        "updated_at",
    ),
    **texts("android_app_url", "ios_app_id", "objective", "campaign_id"),
    **counts("paid_impressions", "total_installs", "orig_spend", "swipes_ups"),
    "spend": "decimal(19,6)",
    **dict.fromkeys(("paid_ecpm", "ecpsu", "ecpi"), "double"),
    **texts("country", "your_code", "account_id", "os"),
    "day": "date",
}

INSTALL_TOTALS = counts("af_install", "af_day1")

# `nique_lin_click` holds unique link clicks; dashboards depend on this spelling.
UNIFIED_ADS = {
    "stats_day": "date",
    **texts("account_name", "account_id", "campaign_name", "campaign_id"),
    **texts("adset_name", "adset_id", "ad_name", "ad_id", "platform", "country"),
    **counts("impressions", "views", "clicks", "nique_lin_click"),
    "conversions": "decimal(18,2)",
    "cost": "decimal(19,6)",
    "is_retargeting": "string",
    **INSTALL_TOTALS,
    **texts("code", "media_source"),
}

AD_COLUMNS = ("ad_name", "ad_id")
UNIFIED_ADSETS = {
    **{name: dtype for name, dtype in UNIFIED_ADS.items() if name not in AD_COLUMNS},
    "conversions": "decimal(28,2)",
    "cost": "decimal(29,6)",
}

ENTITY_DIRECTORY = {
    **texts("network", "level", "entity_id", "name", "parent_id"),
    "name_count": "bigint",
    "first_day": "date",
    "last_day": "date",
}
