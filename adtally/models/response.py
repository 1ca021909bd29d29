"""Fit spend response curves for installs and use them to optimize budget allocation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    ln,
    regr_intercept,
    regr_slope,
    sequence,
    zeroifnull,
)

from adtally.analytics.networks import build_daily_network_metrics
from adtally.sources.feeds import Feeds
from adtally.storage.scratch import materialize

MIN_DAYS = 7

# Curves outside these elasticity bounds are too flat or too linear for reliable budget allocation.
# Extrapolation is limited to these multiples of the spend each curve was fitted on.
ELASTICITY_BOUNDS = (0.05, 0.95)
LEAST_MULTIPLE, GREATEST_MULTIPLE = 0.5, 2.0

_SECTIONS_PER_PASS = 128
_TOLERANCE = 1e-9


def fit_response_curves(campaign_days: DataFrame) -> DataFrame:
    """Fit `installs = base_installs * cost ^ elasticity` to each campaign's daily metrics.

    The model is linear in log-log space, so a single aggregation fits all campaigns.
    """
    cost = col("cost").cast("double")
    regression_cols = (ln("af_install"), ln(cost))
    return (
        campaign_days.filter("cost > 0 AND af_install > 0")
        .groupBy("network", "campaign_id")
        .agg(
            count("*").alias("days"),
            avg(cost).alias("mean_cost"),
            regr_slope(*regression_cols).alias("elasticity"),
            exp(regr_intercept(*regression_cols)).alias("base_installs"),
            (F.min("cost") < F.max("cost")).alias("cost_varies"),
        )
        .filter(f"days >= {MIN_DAYS} AND cost_varies")
        .drop("cost_varies")
    )


def _log_marginal_gain(multiple: float) -> Column:
    """Return the log of marginal installs per unit of spend at a multiple of the current cost."""
    log_coefficient = "ln(base_installs * elasticity)"
    return expr(f"{log_coefficient} + (elasticity - 1) * ln(current_cost * {multiple})")


def _cost_at_log_gain(log_gain: Column) -> Column:
    """Return the cost at which a campaign's log marginal gain is `log_gain`, clamped to bounds."""
    multiple = exp((_log_marginal_gain(1) - log_gain) / (1 - col("elasticity")))
    clamped = least(greatest(multiple, lit(LEAST_MULTIPLE)), lit(GREATEST_MULTIPLE))
    return clamped * col("current_cost")


def _solve_equilibrium_log_gain(campaigns: DataFrame) -> float:
    """Find the common log marginal gain at which total spend equals the current budget.

    Spend decreases as the target gain increases. Each pass computes total spend for many candidates
    at once and narrows the search to the interval that brackets the budget.
    """
    bounds = (
        F.min(_log_marginal_gain(GREATEST_MULTIPLE)),
        F.max(_log_marginal_gain(LEAST_MULTIPLE)),
    )
    low, high = campaigns.select(*(zeroifnull(bound) for bound in bounds)).first()
    while high - low > _TOLERANCE:
        step = (high - low) / _SECTIONS_PER_PASS
        candidates = campaigns.withColumn(
            "section", explode(sequence(lit(1), lit(_SECTIONS_PER_PASS - 1)))
        )
        excess = F.sum(
            _cost_at_log_gain(col("section") * step + low) - col("current_cost")
        )
        totals = candidates.groupBy("section").agg(excess.alias("excess")).collect()
        low += step * sum(row.excess > 0 for row in totals)
        high = low + step
    return (low + high) / 2


def reallocate_budget(curves: DataFrame) -> DataFrame:
    """Reallocate the current total spend to maximize expected installs.

    The curves are concave, so the optimal allocation equalizes marginal gain across all campaigns
    that are not at a spend bound.
    """
    eligible_curves = curves.filter(col("elasticity").between(*ELASTICITY_BOUNDS))
    campaigns = materialize(
        eligible_curves.withColumnRenamed("mean_cost", "current_cost")
    )
    proposed_cost = _cost_at_log_gain(lit(_solve_equilibrium_log_gain(campaigns)))
    return campaigns.select(
        "network",
        "campaign_id",
        "current_cost",
        proposed_cost.alias("proposed_cost"),
        (col("base_installs") * F.pow(proposed_cost, "elasticity")).alias(
            "expected_installs"
        ),
    )


def spend_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted response curve for each campaign with enough days of data."""
    return fit_response_curves(build_daily_network_metrics(Feeds(spark, data_dir)))


def budget_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the optimal allocation of current daily spend across campaigns on all networks."""
    return reallocate_budget(spend_response_curves(spark, data_dir))
