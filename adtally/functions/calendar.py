"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from zoneinfo import available_timezones

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    date_from_unix_date,
    find_in_set,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_micros,
    to_utc_timestamp,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

DEFAULT_ZONE = "America/Los_Angeles"

# Durations in microseconds, the resolution of a Spark timestamp.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`; negative if `end` is earlier."""
    return unix_micros(end) - unix_micros(start)


def floor_timestamp(timestamp: Column | str, interval_micros: int) -> Column:
    """Round a timestamp down to the start of its UTC interval, such as a minute or an hour."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, interval_micros))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / (DAY // SECOND)).cast("int")
    )


def local_day(timestamp: Column | str, zone: Column) -> Column:
    """Return the date of a timestamp in the given time zone."""
    return utc_day(from_utc_timestamp(timestamp, zone))


def local_day_bounds(day: Column, zone: Column) -> dict[str, Column]:
    """Return the start and exclusive end timestamps of a local day, accounting for DST."""
    utc_midnight = unix_date(day).cast("bigint") * DAY
    return {
        "day_start": to_utc_timestamp(timestamp_micros(utc_midnight), zone),
        "day_end": to_utc_timestamp(timestamp_micros(utc_midnight + DAY), zone),
    }


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before the given date."""
    return trunc(day, "week")


def zone_or_default(spark: SparkSession, zone: Column) -> Column:
    """Return `zone` if it is an IANA name that Spark supports, otherwise the default time zone.

    Spark fails the job on an unknown zone but accepts offsets and abbreviations that are not
    IANA names, so the name must be known to both Python and the JVM.
    """
    jvm_zones = spark.sql(
        "SELECT java_method('java.time.ZoneId', 'getAvailableZoneIds')"
    ).first()[0]
    valid_zones = sorted(
        available_timezones().intersection(jvm_zones.strip("[]").split(", "))
    )
    return when(find_in_set(zone, lit(",".join(valid_zones))) > 0, zone).otherwise(
        DEFAULT_ZONE
    )
