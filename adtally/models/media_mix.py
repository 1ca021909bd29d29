"""Estimate the incremental installs from each network's spend, including organic uplift.

Last-touch attribution credits the most recent ad whether or not it had an effect. This model
ignores attribution and regresses a country's total installs on each network's spend. It is
observational: networks with collinear budgets cannot be separated, so check `r_squared` and
`holdout_error` before acting on a country's estimates.
"""

from __future__ import annotations

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    flatten,
    greatest,
    lit,
    mode,
    size,
    trim,
    upper,
    when,
    zeroifnull,
)

from adtally.days import is_in_days
from adtally.functions.codes import normalize_country
from adtally.functions.money import ratio, total
from adtally.models import least_squares, mix_fit
from adtally.models.mix_fit import fit_market
from adtally.operators.frames import union_by_name
from adtally.plans.retention import filter_detail_rows, retention_rows
from adtally.plans.search import uncorrected_search_rows
from adtally.plans.social import social_rows
from adtally.plans.story import story_rows
from adtally.sources.feeds import Feeds
from adtally.storage.scratch import materialize
from adtally.storage.table import collect_distinct_days

# Pickle the fitting modules by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(mix_fit)
cloudpickle.register_pickle_by_value(least_squares)


def build_market_days(
    search: DataFrame, social: DataFrame, story: DataFrame, retention: DataFrame
) -> DataFrame:
    """Aggregate spend per network and installs from all sources by country and day.

    Rows without a two-letter country code form one market with a null country. `installs` is null
    on days when the retention report is missing a platform, as these would look like real drops.
    """
    search = search.select(
        "stats_day", "campaign_id", "country", "impressions", "clicks", "cost"
    )
    combined = union_by_name(
        [
            search.distinct().selectExpr("stats_day", "country", "cost AS search"),
            social.selectExpr("stats_day", "country", "spend AS social"),
            story.selectExpr("day AS stats_day", "country", "spend AS story"),
            filter_detail_rows(retention).select(
                "stats_day", "country", "platform", "installs"
            ),
        ]
    )
    country_code = normalize_country(upper(trim("country")))
    market_key = when(country_code.rlike(r"\A[A-Z]{2}\z"), country_code).alias(
        "country"
    )
    market_days = materialize(
        combined.groupBy(market_key, "stats_day").agg(
            *(
                F.sum(name).cast("double").alias(name)
                for name in (*mix_fit.NETWORKS, "installs")
            ),
            collect_set("platform").alias("platforms"),
        )
    )
    coverage = market_days.groupBy("stats_day").agg(
        size(array_distinct(flatten(collect_set("platforms")))).alias("reported")
    )
    expected = coverage.where("reported > 0").select(mode("reported", True)).scalar()
    completeness = coverage.select(
        "stats_day", (col("reported") >= expected).alias("complete")
    )
    installs = when(col("complete"), zeroifnull("installs")).alias("installs")
    return market_days.join(completeness, "stats_day").select(
        "country", "stats_day", *mix_fit.NETWORKS, installs
    )


def fit_pooled_rates(market_days: DataFrame) -> np.ndarray:
    """Estimate each network's installs per unit of spend, pooling the days of all markets."""
    spend = [greatest(name, lit(0.0)) for name in mix_fit.NETWORKS]
    weight = 1 / (sum(spend) + 1)
    variables = (*spend, col("installs"))
    cross_products = (total(weight * a * b) for a in spend for b in variables)
    sums = market_days.dropna(subset="installs").select(*cross_products).first()
    moments = np.reshape(sums, (len(spend), len(variables)))
    return least_squares.fit_nnls(moments[:, :-1], moments[:, -1])


def fit_media_mix(market_days: DataFrame) -> DataFrame:
    """Estimate the installs due to each network and the baseline, and their cost, per country.

    `marginal_installs` is the gain from one more unit of spend. `holdout_error` is the relative
    error on the last 20% of days when they are excluded from every stage of fitting. `naive_error`
    is the same metric when predicting the mean of the training days.
    """
    days = sorted(collect_distinct_days(market_days.dropna(subset="installs")))
    holdout_days = days[len(days) - int(len(days) * mix_fit.HOLDOUT_FRACTION) :]
    market_days = market_days.withColumn(
        "held_out", is_in_days("stats_day", holdout_days)
    )
    pooled_rates = fit_pooled_rates(market_days.where("NOT held_out"))
    fitted = market_days.groupBy("country").applyInPandas(
        lambda market: fit_market(market, pooled_rates), mix_fit.FIT_SCHEMA
    )
    installs = col("caused_installs")
    return fitted.withColumns(
        {
            "install_share": ratio(
                installs, F.sum(installs).over(Window.partitionBy("country"))
            ),
            "cost_per_caused_install": ratio(col("spend"), installs),
        }
    )


def media_mix_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds and fit a media mix model for each country."""
    loaders = (uncorrected_search_rows, social_rows, story_rows, retention_rows)
    return fit_media_mix(build_market_days(*Feeds(spark, data_dir).derive(*loaders)))
