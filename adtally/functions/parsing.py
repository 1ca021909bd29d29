"""Parsers for dates, numbers and CSV fields in feeds. Malformed input yields null, not an error."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    translate,
    try_to_date,
    when,
)

COUNT_TYPE = "bigint"
AMOUNT_TYPE = "decimal(19,6)"
CONVERSIONS_TYPE = "decimal(18,2)"

# Required format for each numeric type. An empty string is also allowed and means null.
NUMBER_PATTERNS = {
    COUNT_TYPE: r"\d{1,15}+",
    AMOUNT_TYPE: r"-?\d{1,12}+(?:\.\d{1,6}+)?+",
    CONVERSIONS_TYPE: r"-?\d{1,12}+(?:\.\d{1,2}+)?+",
}

_YEAR = r"(?!0000)\d{4}"
_TIME = r"([T ]\d{1,2}:\d{2}.*)?"

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_PLAIN_TEXT = r'[^,"]*+'
_CSV_LINE = rf'\A(?:(?:"{_QUOTED_TEXT}"|{_PLAIN_TEXT}),)++\z'
_CSV_FIELD = rf'\G"?+((?<="){_QUOTED_TEXT}|{_PLAIN_TEXT})"?+,'


def normalize_day(text: Column) -> Column:
    """Parse a date string, returning null if it is not a valid date.

    Accepts `2024-02-09`, `2024/2/9`, `20240209` and `Feb 9, 2024`. The first two may be followed
    by a time and a UTC offset, which never shift the date.
    """
    hyphenated = translate(regexp_extract(text, r"\A[\d/]+", 0), "/", "-")
    return (
        when(text.rlike(rf"\A{_YEAR}-\d\d-\d\d{_TIME}\z"), text.try_cast("date"))
        .when(
            text.rlike(rf"\A{_YEAR}/\d\d?/\d\d?{_TIME}\z"), hyphenated.try_cast("date")
        )
        .when(text.rlike(rf"\A{_YEAR}\d{{4}}\z"), try_to_date(text, "yyyyMMdd"))
        .when(
            text.rlike(rf"\A[A-Z][a-z][a-z] \d\d?, {_YEAR}\z"),
            try_to_date(text, "MMM d, y"),
        )
    )


def parse_number(text: Column, data_type: str) -> Column:
    """Parse a number as `data_type`, returning null if the text is empty or malformed."""
    return regexp_substr(text, lit(rf"\A{NUMBER_PATTERNS[data_type]}\z")).try_cast(
        data_type
    )


def has_malformed_number(fields: Iterable[tuple[Column, str]]) -> Column:
    """Return true if any numeric field in the (text, type) pairs does not match its type's format.

    Fields are comma-joined and checked with one regex, so an embedded comma also fails the match.
    """
    numeric_fields = [
        (text, NUMBER_PATTERNS[data_type])
        for text, data_type in fields
        if data_type in NUMBER_PATTERNS
    ]
    combined_pattern = ",".join(f"(?:{pattern})?+" for _, pattern in numeric_fields)
    return ~array_join(array(*(text for text, _ in numeric_fields)), ",", "").rlike(
        rf"\A{combined_pattern}\z"
    )


def cast_field(text: Column, data_type: str) -> Column:
    """Cast an already validated field. Only empty strings become null: `NA` is a country code."""
    return when(text != "", text.try_cast(data_type))


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields and strip their outer quotes; null if the quoting is malformed.

    Spark's CSV parser silently repairs stray quotes; here they must invalidate the line.
    Inner quotes stay escaped until `undouble_quotes` is applied to the string fields.
    """
    terminated_line = concat(line, lit(","))
    return when(~line.contains('"'), split(line, ",")).when(
        terminated_line.rlike(_CSV_LINE),
        regexp_extract_all(terminated_line, lit(_CSV_FIELD)),
    )


def undouble_quotes(field: Column) -> Column:
    """Unescape the doubled quotes in a CSV field."""
    return replace(field, lit('""'), lit('"'))
