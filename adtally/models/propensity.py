"""Predict whether a new user will return within a week, based on their first-day activity."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    isnotnull,
    lit,
    log1p,
    when,
    zeroifnull,
)

from adtally.days import day_literal
from adtally.events.log import (
    CONNECTION,
    PURCHASE,
    REGISTRATION,
    SESSION,
    days_since_install,
    join_user_installs,
    get_first_installs,
    find_skewed_users,
    is_event_type,
    filter_user_events,
    once,
    join_catalog,
)
from adtally.functions.calendar import DAY, utc_day
from adtally.settings import REPORTING_PERIOD
from adtally.sources.feeds import Feeds
from adtally.storage.scratch import materialize

FIRST_SCORED_DAY = date(2024, 3, 8)

# A user has returned if they have a session within this inclusive range of days since install.
FIRST_RETURN_AGE, LAST_RETURN_AGE = 2, 7

FIRST_DAY_EVENTS = (SESSION, REGISTRATION, CONNECTION, PURCHASE)
ACTIVITY = (*FIRST_DAY_EVENTS, "next_day_sessions")
ORIGIN = ("platform", "country", "media_source")

_HASHED_FEATURES = 1 << 10
# L2 regularization strength, expressed as an equivalent number of training examples.
_PRIOR_STRENGTH = 5.0


def build_first_day_profiles(
    events: DataFrame, catalog: DataFrame, last_logged_day: date
) -> DataFrame:
    """Build one row per user with acquisition and first-24-hour features and a `returned` label.

    `returned` is null for users whose first week is incomplete as of `last_logged_day`.
    """
    installs = materialize(get_first_installs(events, "ad_id", "platform", "country"))
    user_events = join_user_installs(
        filter_user_events(events, *FIRST_DAY_EVENTS),
        installs.select("user_id", "install_ts"),
        find_skewed_users(events),
    ).withColumns(
        {"age": days_since_install(), "first_day": col("since_install") <= DAY}
    )
    first_week = user_events.filter(f"since_install >= 0 AND age <= {LAST_RETURN_AGE}")
    is_first_day = col("first_day")
    is_session = is_event_type(SESSION)
    activity = (
        once(first_week, "user_id", "event_type", "age", "first_day")
        .groupBy("user_id")
        .agg(
            *(
                count_if(is_first_day & is_event_type(name)).alias(name)
                for name in FIRST_DAY_EVENTS
            ),
            count_if(is_first_day & is_session & (col("age") == 1)).alias(
                "next_day_sessions"
            ),
            bool_or(is_session & (col("age") >= FIRST_RETURN_AGE)).alias("returned"),
        )
    )
    users = installs.join(activity, "user_id", "left")
    users = join_catalog(users, catalog, "media_source", how="left")
    install_day = utc_day("install_ts")
    is_week_complete = date_add(install_day, LAST_RETURN_AGE) <= day_literal(
        last_logged_day
    )
    return users.select(
        "user_id",
        install_day.alias("install_day"),
        when(is_week_complete, col("returned").eqNullSafe(True)).alias("returned"),
        *(log1p(zeroifnull(name)).alias(name) for name in ACTIVITY),
        *ORIGIN,
    )


def score_return_propensity(profiles: DataFrame, first_scored_day: date) -> DataFrame:
    """Train a logistic regression on installs before `first_scored_day` and `score` the rest.

    Falls back to a constant score unless the training data contains both classes.
    """
    hasher = FeatureHasher(
        inputCols=[*ACTIVITY, *ORIGIN],
        outputCol="features",
        numFeatures=_HASHED_FEATURES,
    )
    users = hasher.transform(materialize(profiles))
    is_scored = col("install_day") >= day_literal(first_scored_day)
    training_data = users.filter(~is_scored & isnotnull("returned"))
    num_examples, num_positive = training_data.select(
        count("*"), count_if("returned")
    ).first()

    scored = users.filter(is_scored)
    score = lit((num_positive + 1) / (num_examples + 2))
    if 0 < num_positive < num_examples:
        estimator = LogisticRegression(
            regParam=_PRIOR_STRENGTH / num_examples,
            standardization=False,
            maxIter=50,
            tol=1e-5,
        )
        model = estimator.fit(
            training_data.withColumn("label", col("returned").cast("double"))
        )
        scored = model.transform(scored)
        score = vector_to_array("probability")[1]
    return scored.select("user_id", "install_day", "returned", score.alias("score"))


def return_propensity(
    spark: SparkSession,
    data_dir: str,
    first_scored_day: date = FIRST_SCORED_DAY,
    last_logged_day: date = REPORTING_PERIOD.last,
) -> DataFrame:
    """Predict the return probability of each user who installed on or after `first_scored_day`."""
    feeds = Feeds(spark, data_dir)
    profiles = build_first_day_profiles(
        feeds["ad_events"], feeds["ad_catalog"], last_logged_day
    )
    return score_return_propensity(profiles, first_scored_day)
