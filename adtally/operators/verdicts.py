"""Row-level validation: every feed row gets a `verdict`, so none is dropped silently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

OK = "ok"


def with_verdict(df: DataFrame, **rejection_rules: Column) -> DataFrame:
    """Add `verdict`: the name of the first matching rejection rule, or `ok` if none matches."""
    (first_reason, first_condition), *remaining_rules = rejection_rules.items()
    verdict = when(first_condition, first_reason)
    for reason, condition in remaining_rules:
        verdict = verdict.when(condition, reason)
    return df.withColumn("verdict", verdict.otherwise(OK))


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter(col("verdict") == OK)


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return validated.filter(col("verdict") != OK)
