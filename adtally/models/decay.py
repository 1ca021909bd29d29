"""Project day-30 retention from the first two weeks."""

from __future__ import annotations

from math import log
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, least, lit, ln

from adtally.analytics.retention import SEGMENT_COLUMNS, compute_retention_rates
from adtally.plans.retention import retention_rows
from adtally.sources.feeds import Feeds

FITTED_AGES = (1, 7, 14)
PROJECTED_AGE = 30


def project_retention(retention: DataFrame) -> DataFrame:
    """Fit `rate = c * age ^ decay` to each segment's early rates and extrapolate to day 30.

    Every segment uses the same ages, so the log-log least-squares fit reduces to a fixed weighted
    sum of the three log rates.
    """
    mean_log_age = fmean(log(age) for age in FITTED_AGES)
    offsets = {age: log(age) - mean_log_age for age in FITTED_AGES}
    log_rates = {age: ln(f"rate_{age}") for age in FITTED_AGES}
    sum_of_squares = sum(offset**2 for offset in offsets.values())
    decay = sum(
        log_rates[age] * (offset / sum_of_squares) for age, offset in offsets.items()
    )
    mean_log_rate = sum(log_rates.values()) / len(FITTED_AGES)
    projected_rate = exp(mean_log_rate + decay * (log(PROJECTED_AGE) - mean_log_age))
    return (
        compute_retention_rates(retention, *SEGMENT_COLUMNS)
        .filter(" AND ".join(f"rate_{age} > 0" for age in FITTED_AGES))
        .select(
            *SEGMENT_COLUMNS,
            decay.alias("decay"),
            least(projected_rate, lit(1.0)).alias(f"projected_rate_{PROJECTED_AGE}"),
            col(f"rate_{PROJECTED_AGE}").alias(f"observed_rate_{PROJECTED_AGE}"),
        )
    )


def retention_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return projected and observed day-30 retention per media source, platform and country."""
    return project_retention(retention_rows(Feeds(spark, data_dir)))
