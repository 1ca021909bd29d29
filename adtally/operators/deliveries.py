"""Idempotent merging of deliveries into stored rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from adtally.operators.joins import join_lookup


def merge_deliveries(
    stored: DataFrame,
    incoming: DataFrame,
    deliveries: DataFrame,
    keys: Sequence[str],
    part: str | None,
) -> DataFrame:
    """Merge `incoming` rows into `stored` for the `deliveries` identified by `keys`.

    A complete delivery replaces all of its previously stored rows. A stream may split a delivery
    into parts, each labelled with its batch as `part`. Parts accumulate, overwrite only their own
    earlier attempt, and are ignored if the complete delivery is already stored.
    """
    incoming = incoming.withColumn("part", lit(part).cast("string")).select(
        *stored.columns
    )
    if part is None:
        unchanged = join_lookup(
            stored, deliveries.select(*keys).distinct(), keys, "left_anti"
        )
        return unchanged.unionByName(incoming)
    complete_keys = stored.filter(isnull("part")).select(*keys).distinct()
    unchanged = stored.filter(~col("part").eqNullSafe(part))
    return unchanged.unionByName(
        join_lookup(incoming, complete_keys, keys, "left_anti")
    )
