"""Cluster social ads by eCPM, click rate and cost per install.

Uses k-means initialized from eCPM quantile buckets, which Spark ML's estimator does not support.
This makes the segments deterministic across runs and partitionings, and ensures that their
within-cluster variance never exceeds that of the initial buckets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    expr,
    isnotnull,
    least,
    lit,
    ln,
    stddev_pop,
    struct,
)

from adtally.functions.money import ecpm, ratio, total
from adtally.operators.frames import with_constant_columns
from adtally.operators.ordered import with_running_totals
from adtally.plans.social import social_rows
from adtally.sources.feeds import Feeds
from adtally.storage.scratch import materialize

NUM_SEGMENTS = 4
FEATURES = ("ecpm", "click_rate", "cost_per_install")
_SCALED_FEATURES = [f"z_{name}" for name in FEATURES]

# Stop iterating when at most this fraction of ads would be reassigned to another segment.
CONVERGENCE_THRESHOLD = 0.01
_MIN_STDDEV = 1e-12

Centroids = Mapping[int, Sequence[float]]


def build_ad_profiles(social: DataFrame) -> DataFrame:
    """Compute the features of each ad with positive spend, impressions, clicks and installs."""
    metrics = ("spend", "impressions", "action_link_click", "action_mobile_app_install")
    ads = social.filter(isnotnull("ad_id")).groupBy("ad_id")
    ads = ads.agg(*(total(name).alias(name) for name in metrics)).filter(
        least(*metrics) > 0
    )
    spend, impressions, clicks, installs = map(col, metrics)
    return ads.select(
        "ad_id",
        ecpm(spend, impressions).alias("ecpm"),
        ratio(clicks, impressions).alias("click_rate"),
        ratio(spend, installs).alias("cost_per_install"),
    )


def _standardize_features(profiles: DataFrame) -> DataFrame:
    log_features = [ln(name) for name in FEATURES]
    moments = profiles.select(
        *(struct(avg(x), stddev_pop(x)) for x in log_features)
    ).first()
    return profiles.withColumns(
        {
            name: (x - mean) / stddev if stddev and stddev > _MIN_STDDEV else lit(0.0)
            for name, x, (mean, stddev) in zip(
                _SCALED_FEATURES, log_features, moments, strict=True
            )
        }
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and its `segment`."""
    candidates = []
    for segment, centroid in centroids.items():
        squares = (
            f"pow({name} - ({c!r}D), 2)"
            for name, c in zip(_SCALED_FEATURES, centroid, strict=True)
        )
        candidates.append(
            f"struct({' + '.join(squares)} AS distance, {segment} AS segment)"
        )
    return expr(f"array_min(array({', '.join(candidates)}))")


def _compute_centroids(points: DataFrame, segment: Column) -> tuple[Centroids, bool]:
    """Return the segment centroids and whether an empty segment was reseeded.

    An empty segment is reseeded at the ad farthest from its nearest centroid.
    """
    means = points.groupBy(segment).agg(array(*map(avg, _SCALED_FEATURES)))
    centroids = dict(means.collect())
    empty_ids = set(range(NUM_SEGMENTS)) - centroids.keys()
    if not centroids or not empty_ids:
        return centroids, False
    farthest = F.max(
        struct(_nearest_centroid(centroids)["distance"], array(*_SCALED_FEATURES))
    )
    distance, point = points.select(farthest).first()[0]
    return (
        ({**centroids, min(empty_ids): point}, True)
        if distance > _MIN_STDDEV
        else (centroids, False)
    )


def segment_ads(profiles: DataFrame) -> DataFrame:
    """Cluster the ads and add a `segment` column with values from 0 to 3."""
    ranked = with_running_totals(
        with_constant_columns(profiles, ads=1), [], ["ecpm", "ad_id"], ["ads"]
    )
    points = _standardize_features(materialize(ranked))

    # Initialize with buckets of nearly equal size, larger buckets first, as in NTILE.
    size = f"(total_ads DIV {NUM_SEGMENTS})"
    remainder = f"pmod(total_ads, {NUM_SEGMENTS})"
    indicators = (
        f"int(running_ads > {n} * {size} + least({n}, {remainder}))"
        for n in range(1, NUM_SEGMENTS)
    )
    segment = expr(" + ".join(indicators))
    while True:
        centroids, reseeded = _compute_centroids(points, segment)
        if not centroids:
            break
        new_segment = _nearest_centroid(centroids)["segment"]
        reassignment_rate = points.select(
            avg((new_segment != segment).cast("double"))
        ).first()[0]
        if reassignment_rate <= CONVERGENCE_THRESHOLD and not reseeded:
            break
        segment = new_segment
    return points.select(*profiles.columns, segment.alias("segment"))


def ad_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster social ads into four segments to show which types of ads the budget is spent on."""
    return segment_ads(build_ad_profiles(social_rows(Feeds(spark, data_dir))))
