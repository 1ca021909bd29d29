"""Subtotals over every subset of the given dimensions, computed in a single scan."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_get, col, grouping_id, lit, when

ALL = "all"


def is_subtotal(dimensions: Sequence[str]) -> Column:
    """Return true if any dimension is `all`, otherwise false. A null dimension is not rolled up."""
    return reduce(or_, (col(name).eqNullSafe(ALL) for name in dimensions))


def subtotals(
    df: DataFrame,
    period_col: str,
    dimensions: Sequence[str],
    measures: Sequence[str],
    with_finest: bool = False,
) -> DataFrame:
    """Sum the measures per period for each subset of the dimensions.

    A dimension outside the subset becomes `all` and sets its bit in `rolled_up`, with the first
    dimension as the most significant bit. The period is never rolled up, and the finest grain is
    included only if `with_finest` is set. Rows are pre-aggregated to the finest grain, so only
    those aggregates are replicated per grouping set.
    """
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    sizes = range(len(dimensions) + 1 if with_finest else len(dimensions))
    grouping_sets = [
        [period_col, *subset]
        for size in sizes
        for subset in combinations(dimensions, size)
    ]
    aggregated = (
        df.groupBy(period_col, *dimensions)
        .agg(*sum_exprs)
        .groupingSets(grouping_sets, period_col, *dimensions)
        .agg(grouping_id().cast("int").alias("rolled_up"), *sum_exprs)
    )
    return aggregated.withColumns(
        {
            name: when(bit_get("rolled_up", lit(bit)) == 1, ALL).otherwise(col(name))
            for bit, name in enumerate(reversed(dimensions))
        }
    )
