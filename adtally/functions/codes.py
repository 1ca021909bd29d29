"""Normalization of the codes and labels used as join keys across feeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, replace, upper, when

# Platform codes used in the stored source tables.
ANDROID, IOS, OTHER_PLATFORM = 0, 1, 2
PLATFORM_CODES = {"android": ANDROID, "ios": IOS}


def platform_code(
    name: Column,
    codes: Mapping[str, int] = PLATFORM_CODES,
    fallback: int = OTHER_PLATFORM,
) -> Column:
    """Map a platform name to its code by exact match, or to `fallback` if unknown or null."""
    matches = [when(name == platform, code) for platform, code in codes.items()]
    return coalesce(*matches, lit(fallback))


def platform_label(code: Column) -> Column:
    """Return `Android` for the Android code and `iOS` otherwise, even for unknown platforms."""
    return when(code == ANDROID, "Android").otherwise("iOS")


def normalize_country(country: Column) -> Column:
    """Replace `UK` (case-insensitive) with the ISO code `GB`."""
    return when(upper(country) == "UK", "GB").otherwise(country)


def normalize_account_id(account_id: Column) -> Column:
    """Cast a search account id to string and remove dashes; the network uses both formats."""
    return replace(account_id.cast("string"), lit("-"))
