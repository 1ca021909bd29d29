"""Money and unit cost expressions. Amounts are exact decimals; only ratios are floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

MONEY_TYPE = "decimal(19,6)"
MONEY_TOTAL_TYPE = "decimal(29,6)"
CONVERSIONS_TOTAL_TYPE = "decimal(28,2)"
MICROS_PER_UNIT = 1_000_000


def micros_to_units(micros: Column) -> Column:
    """Convert micros to currency units without loss of precision."""
    return (micros.cast("decimal(19,0)") / MICROS_PER_UNIT).cast(MONEY_TYPE)


def total(column: Column | str, data_type: str | None = None) -> Column:
    """Sum a column, treating nulls as 0, and optionally cast the result to `data_type`."""
    sum_expr = coalesce(F.sum(column), lit(0))
    return sum_expr.cast(data_type) if data_type else sum_expr


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, returning null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def per_unit(amount: Column, units: Column) -> Column:
    """Return the amount per click, swipe, install or other unit, or 0 if `units` is 0."""
    return when(units == 0, 0.0).otherwise(ratio(amount, units))


def ecpm(cost: Column, impressions: Column) -> Column:
    """Return the cost per thousand impressions, or 0 if there are no impressions."""
    return per_unit(cost, impressions) * 1000
