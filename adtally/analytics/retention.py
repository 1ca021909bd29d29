"""Retention rates from the stored retention counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from adtally.functions.calendar import week_start
from adtally.functions.money import ratio, total
from adtally.plans.retention import filter_detail_rows, retention_rows
from adtally.schemas import RETENTION_AGES
from adtally.sources.feeds import Feeds

SEGMENT_COLUMNS = ["media_source", "platform", "country"]


def _retention_rate(age: int) -> Column:
    retained = col(f"retention_day_{age}")
    installs = col("installs")
    is_measured = retained.isNotNull() & installs.isNotNull()
    return ratio(F.sum(when(is_measured, retained)), F.sum(when(is_measured, installs)))


def compute_retention_rates(
    retention: DataFrame, *group_columns: Column | str
) -> DataFrame:
    """Compute installs and `rate_<age>` per group. Each rate excludes cohorts below that age."""
    rates = [_retention_rate(age).alias(f"rate_{age}") for age in RETENTION_AGES]
    return (
        filter_detail_rows(retention)
        .groupBy(*group_columns)
        .agg(total("installs").alias("installs"), *rates)
    )


def retention_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention rates per media source, platform and country."""
    retention = retention_rows(Feeds(spark, data_dir))
    return compute_retention_rates(
        retention, week_start("stats_day").alias("week"), *SEGMENT_COLUMNS
    )
