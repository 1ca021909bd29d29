"""Markov chain attribution: score placement channels by their removal effect on user paths.

Follows Anderl et al., "Mapping the customer journey" (2016). Spark reduces the log to transition
counts. All removal effects then follow from the fundamental matrix N (expected visits), the
inverse of I - T: a walk from the start reaches channel c with probability N[start, c] / N[c, c],
and removing c loses that probability times the probability of installing from c.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    inline,
    isnotnull,
    lit,
    struct,
    substr,
    when,
)

from adtally.events.log import (
    CLICK,
    IMPRESSION,
    get_first_installs,
    find_skewed_users,
    filter_user_events,
    once,
)
from adtally.functions.money import per_unit
from adtally.operators.frames import with_constant_columns
from adtally.operators.joins import join_skewed, join_lookup
from adtally.operators.ordered import with_previous_value
from adtally.operators.sizing import repartition_by_keys, estimate_num_partitions
from adtally.sources.feeds import Feeds
from adtally.storage.scratch import materialize, replace_materialized

# Channel states are prefixed so that channel names cannot collide with the other three states.
START = "start"
INSTALLED = "installed"
LOST = "lost"
CHANNEL = "channel:"

_CONVERGENCE_TOLERANCE = 1e-15


def count_transitions(events: DataFrame) -> DataFrame:
    """Count the transitions (`steps`) from each state (`origin`) to the next (`target`).

    A path is a user's impressions and clicks up to their first install, if they have one.
    """
    skewed_users = find_skewed_users(events)
    touches = filter_user_events(events, IMPRESSION, CLICK).filter(isnotnull("channel"))
    num_partitions = estimate_num_partitions(events.sparkSession, touches.count())
    touches = join_skewed(
        touches, get_first_installs(events), "user_id", skewed_users, "left"
    )
    # Either key co-locates duplicates. Without skew, reuse the user partitioning to skip a shuffle.
    touches = repartition_by_keys(
        touches, num_partitions, "user_id" if skewed_users.isEmpty() else "event_id"
    )
    path_events = once(
        touches.filter("install_ts IS NULL OR ts <= install_ts"),
        *("user_id", "ts", "channel"),
        isnotnull("install_ts").alias("installs"),
    )
    lagged = with_previous_value(
        path_events,
        "user_id",
        ["ts", "event_id"],
        "channel",
        skewed_users,
        num_partitions,
    )
    pair_counts = lagged.groupBy(
        "previous_channel", "channel", "is_last", "installs"
    ).count()

    current_state = concat(lit(CHANNEL), "channel")
    previous_state = coalesce(concat(lit(CHANNEL), "previous_channel"), lit(START))
    absorbing_state = when(col("installs"), INSTALLED).otherwise(LOST)
    transition = struct(previous_state.alias("origin"), current_state.alias("target"))
    final_transition = when(
        col("is_last"),
        struct(current_state.alias("origin"), absorbing_state.alias("target")),
    )
    return (
        pair_counts.select(
            inline(array_compact(array(transition, final_transition))), "count"
        )
        .groupBy("origin", "target")
        .agg(F.sum("count").alias("steps"))
    )


def _sum_weights(terms: DataFrame) -> DataFrame:
    return terms.groupBy(*terms.drop("weight").columns).agg(
        F.sum("weight").alias("weight")
    )


def _matrix_product_terms(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the terms of a matrix product, before summation."""
    right_factors = right.selectExpr("origin AS via", "target", "weight AS factor")
    terms = left.withColumnRenamed("target", "via").join(right_factors, "via")
    return terms.withColumn("weight", col("weight") * col("factor")).drop(
        "via", "factor"
    )


def compute_expected_visits(transition_probs: DataFrame) -> DataFrame:
    """Compute the expected visits (`weight`) to `target` from `origin` before absorption.

    Sums the powers of the transition matrix by repeated squaring. One product per iteration both
    extends the partial sum and squares the power, doubling the number of steps covered.
    """
    identity = transition_probs.selectExpr(
        "origin", "origin AS target", "1D AS weight"
    ).distinct()
    transient_probs = transition_probs.filter(~col("target").isin(INSTALLED, LOST))
    sum_and_power = materialize(
        with_constant_columns(identity, is_sum=True).unionByName(
            with_constant_columns(transient_probs, is_sum=False)
        )
    )
    while not sum_and_power.filter(
        ~col("is_sum") & (col("weight") > _CONVERGENCE_TOLERANCE)
    ).isEmpty():
        product_terms = _matrix_product_terms(
            sum_and_power, sum_and_power.filter("NOT is_sum")
        )
        sum_and_power = replace_materialized(
            sum_and_power,
            _sum_weights(sum_and_power.filter("is_sum").unionByName(product_terms)),
        )
    return sum_and_power.filter("is_sum").drop("is_sum")


def compute_removal_effects(transitions: DataFrame) -> DataFrame:
    """Compute each channel's touches, share of installs lost if removed, and credited installs."""
    transitions = materialize(transitions)
    touch_counts = transitions.groupBy("origin").agg(F.sum("steps").alias("touches"))
    transition_probs = join_lookup(transitions, touch_counts, ["origin"]).selectExpr(
        "origin", "target", "steps / touches AS weight"
    )
    visits = compute_expected_visits(transition_probs)
    install_probs = _sum_weights(
        _matrix_product_terms(
            visits, transition_probs.filter(col("target") == INSTALLED)
        )
    )
    visits_from_start = visits.filter(col("origin") == START).select("target", "weight")
    self_visits = visits.filter("origin = target").select("origin", "weight")
    losses = materialize(
        touch_counts.join(visits_from_start.toDF("origin", "from_start"), "origin")
        .join(self_visits.toDF("origin", "from_itself"), "origin")
        .join(install_probs, "origin", "left")
        .selectExpr(
            "origin",
            "touches",
            "from_start / from_itself * coalesce(weight, 0) AS loss",
        )
    )

    # Removing the start state loses every install, so its loss is the overall install probability.
    channel_losses = losses.filter(col("origin") != START)
    overall_install_prob = losses.filter(col("origin") == START).select("loss").scalar()
    total_loss = channel_losses.select(F.sum("loss")).scalar()
    total_installs = (
        transitions.filter(col("target") == INSTALLED).select(F.sum("steps")).scalar()
    )
    return channel_losses.select(
        substr("origin", lit(len(CHANNEL) + 1)).alias("channel"),
        "touches",
        per_unit(col("loss"), overall_install_prob).alias("removal_effect"),
        per_unit(col("loss") * total_installs, total_loss).alias("credited_installs"),
    )


def markov_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's removal effect and credited installs from the full event log."""
    return compute_removal_effects(
        count_transitions(Feeds(spark, data_dir)["ad_events"])
    )
