"""Predict attributed installs from the social network's metrics, which arrive a day earlier."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, isnotnull, lit, when

from adtally.days import day_literal
from adtally.functions.money import MONEY_TOTAL_TYPE, total
from adtally.models.least_squares import fit_nnls
from adtally.plans.attribution import attribution_rows, aggregate_installs
from adtally.plans.social import social_rows
from adtally.sources.feeds import Feeds
from adtally.storage.scratch import materialize

FIRST_PREDICTED_DAY = date(2024, 3, 18)

# Cost appears twice: records without action lists report no installs, so it is their only signal.
FEATURES = ("claimed", "clicks", "cost", "unclaimed_cost")
_FITTING_PASSES = 6


def build_ad_day_examples(social: DataFrame, attribution: DataFrame) -> DataFrame:
    """Build one example per ad and day, with network-reported metrics and attributed installs."""
    zero_install_spend = when(col("action_mobile_app_install") == 0, col("spend"))
    daily_metrics = (
        social.filter(isnotnull("ad_id"))
        .groupBy("stats_day", "ad_id")
        .agg(
            total("action_mobile_app_install").alias("claimed"),
            total("action_link_click").alias("clicks"),
            total("spend", MONEY_TOTAL_TYPE).alias("cost"),
            total(zero_install_spend).alias("unclaimed_cost"),
        )
    )
    installs = aggregate_installs(attribution, "ad").drop("af_day1")
    return daily_metrics.join(installs, ["stats_day", "ad_id"], "left").fillna(
        {"af_install": 0}
    )


def _prediction(coefficients: np.ndarray) -> Column:
    terms = (
        f"{name} * {float(c)!r}D"
        for name, c in zip(FEATURES, coefficients, strict=True)
    )
    return expr(f"greatest({' + '.join(terms)}, 0D)")


def fit_install_model(examples: DataFrame) -> np.ndarray:
    """Fit non-negative feature coefficients that minimize absolute error.

    Days the provider has not reported look like zero-install days and would bias an ordinary
    least-squares fit downward, so this uses iteratively reweighted least squares. Each pass weights
    examples by their inverse absolute residual and aggregates them into one small matrix.
    """
    products = [
        f"weight * {a} * {b}" for a in FEATURES for b in (*FEATURES, "af_install")
    ]
    weight = expr("1 / (1 + claimed)")
    for _ in range(_FITTING_PASSES):
        weighted = examples.withColumn("weight", weight)
        sums = weighted.selectExpr(
            *(f"coalesce(sum({product}), 0)" for product in products)
        )
        moments = np.reshape(sums.first(), (len(FEATURES), -1))
        coefficients = fit_nnls(moments[:, :-1], moments[:, -1])
        weight = 1 / greatest(
            F.abs(col("af_install") - _prediction(coefficients)), lit(0.5)
        )
    return coefficients


def nowcast_installs(
    social: DataFrame, attribution: DataFrame, first_day: date = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Train on the days before `first_day` and predict each ad's installs from that day on."""
    examples = materialize(build_ad_day_examples(social, attribution))
    is_training = col("stats_day") < day_literal(first_day)
    prediction = _prediction(fit_install_model(examples.filter(is_training)))
    return examples.filter(~is_training).select(
        "ad_id",
        "stats_day",
        "cost",
        "af_install",
        prediction.alias("predicted_installs"),
    )


def install_nowcast(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Return predicted installs for social ads, alongside attributed installs where available."""
    feeds = Feeds(spark, data_dir)
    return nowcast_installs(*feeds.derive(social_rows, attribution_rows), first_day)
