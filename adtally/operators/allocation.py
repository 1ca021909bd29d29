"""Proportional allocation of integer totals that preserves their sum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number, when


def largest_remainder_split(
    df: DataFrame,
    groups: Sequence[str],
    weight: str,
    totals: Sequence[str],
    tie_break: Column,
) -> DataFrame:
    """Replace each group total, repeated on the group's rows, with the row's allocated share.

    Shares are proportional to `weight`, or equal if all weights are 0. Each row gets the integer
    part of its exact share, and leftover units go one each to the rows with the largest remainders.
    A null total stays null. The arithmetic is exact even if total times weight overflows 64 bits.

    Each group is one window partition, so aggregate to the target grain (such as country) first.
    """
    window = Window.partitionBy(*groups)
    weights = when(F.max(weight).over(window) > 0, col(weight)).otherwise(1)
    allocated = df.withColumn("_weight", weights.cast("decimal(19,0)"))
    allocated = allocated.withColumn("_weights", F.sum("_weight").over(window))
    for name in totals:
        scaled = f"CAST({name} AS decimal(19,0)) * _weight"
        quotient = expr(f"{scaled} DIV _weights")
        remainder = expr(f"{scaled} % _weights")
        rank = row_number().over(window.orderBy(remainder.desc(), tie_break))
        leftover_units = col(name) - F.sum(quotient).over(window)
        allocated = allocated.withColumn(
            name, quotient + (rank <= leftover_units).cast("bigint")
        )
    return allocated.select(*df.columns)
