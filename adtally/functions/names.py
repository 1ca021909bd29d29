"""Expressions that parse attributes from campaign names, based on naming conventions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, lower, split, upper, when

from adtally.functions.codes import ANDROID, IOS, platform_code

# Placeholders for names that break the convention. Dashboards filter on these exact spellings.
UNKNOWN_COUNTRY = "UNKOWN"
UNKNOWN_TOKEN = "UNKNOWN"

# Platform abbreviations used in social campaign names.
PLATFORM_TOKENS = {"ANDR": ANDROID, "IOS": IOS}

STORY_NAME_TOKEN_COUNT = 5


def country_from_name(name: Column) -> Column:
    """Extract the country from a search campaign name `x-y-COUNTRY-z`, without normalizing it."""
    return coalesce(get(split(name, "-"), 2), lit(UNKNOWN_COUNTRY))


def has_platform_token(name: Column) -> Column:
    """Return true if a social campaign name has a second token, valid or not; false for null."""
    return coalesce(name.contains("_"), lit(False))


def platform_from_name(name: Column) -> Column:
    """Extract the platform code from a social campaign name `x_PLATFORM_y` (case-insensitive)."""
    return platform_code(upper(get(split(name, "_"), 1)), PLATFORM_TOKENS)


def has_story_tokens(name: Column) -> Column:
    """Return true if a story campaign name has all tokens of `x_OS_COUNTRY_ACCOUNT_CODE`."""
    return get(split(name, "_"), STORY_NAME_TOKEN_COUNT - 1).isNotNull()


def parse_campaign_name(name: Column) -> dict[str, Column]:
    """Parse a story campaign name into four fields. All are `UNKNOWN` if any token is missing."""
    tokens = split(name, "_")
    is_complete = has_story_tokens(name)
    fields = {
        "os": upper(get(tokens, 1)),
        "country": get(tokens, 2),
        "account_id": get(tokens, 3),
        "your_code": get(tokens, 4),
    }
    return {
        column: when(is_complete, value).otherwise(UNKNOWN_TOKEN)
        for column, value in fields.items()
    }


def retargeting_flag(name: Column) -> Column:
    """Return `TRUE` if the name contains `retargeting` (case-insensitive), otherwise `FALSE`."""
    return when(lower(name).contains("retargeting"), "TRUE").otherwise("FALSE")
