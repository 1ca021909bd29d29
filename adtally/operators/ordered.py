"""Running totals and lagged values for groups too large for one window partition.

A window sends each group to a single task. Here the rows are range-partitioned into ordered blocks
of similar size, so a large group spans many. Each block gets one carry row that summarizes the
group's preceding blocks, and a regular window then runs within the block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    first,
    lag,
    lead,
    lit,
    max_by,
    spark_partition_id,
    struct,
)

from adtally.operators.frames import with_constant_columns, union_by_name
from adtally.operators.joins import split_by_hot_keys
from adtally.operators.sizing import repartition_by_keys
from adtally.storage.scratch import materialize


def _assign_range_blocks(
    df: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[Column | str],
    num_blocks: int | None = None,
) -> DataFrame:
    """Assign block ids by range, materializing them because the range bounds come from a sample."""
    partitioned = df.repartitionByRange(
        *([num_blocks] if num_blocks else []), *groups, *order_by
    )
    return materialize(partitioned.withColumn("_block", spark_partition_id()))


def _union_carry_rows(blocks: DataFrame, carry_rows: DataFrame) -> DataFrame:
    return union_by_name(
        [
            with_constant_columns(blocks, _own=True),
            with_constant_columns(carry_rows, _own=False),
        ]
    )


def with_running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add `running_<col>` (through the current row) and `total_<col>` (per group) for `value_cols`.

    `order_by` must be unique within a group. If `groups` is empty, all rows form one group.
    """
    if not groups:
        return with_running_totals(
            with_constant_columns(df, _all=True), ["_all"], order_by, value_cols
        ).drop("_all")
    blocks = _assign_range_blocks(df, groups, order_by)
    group_window = Window.partitionBy(*groups)
    preceding_window = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_rows = (
        blocks.groupBy(*groups, "_block")
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .select(
            *groups,
            "_block",
            *(
                F.sum(name).over(preceding_window).alias(f"_earlier_{name}")
                for name in value_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in value_cols
            ),
        )
    )
    running_window = (
        Window.partitionBy(*groups, "_block")
        .orderBy("_own", *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    new_cols = {}
    for name in value_cols:
        new_cols[f"running_{name}"] = F.sum(coalesce(name, f"_earlier_{name}")).over(
            running_window
        )
        new_cols[f"total_{name}"] = first(f"total_{name}").over(running_window)
    with_totals = _union_carry_rows(blocks, carry_rows).withColumns(new_cols)
    return with_totals.filter("_own").select(*df.columns, *new_cols)


def with_previous_value(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_col: str,
    hot_keys_df: DataFrame,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add `previous_<value_col>` from each key's preceding row, and `is_last` for its final row.

    `order_by` must be unique within a key. Only hot keys are split into blocks; the others fit in
    a regular window. If `num_partitions` is omitted, Spark chooses the partition count.
    """
    previous_col = f"previous_{value_col}"
    key_window = Window.partitionBy(key).orderBy(*order_by)
    new_cols = {
        previous_col: lag(value_col).over(key_window),
        "is_last": lead(lit(0)).over(key_window).isNull(),
    }
    if hot_keys_df.isEmpty():
        return repartition_by_keys(df, num_partitions, key).withColumns(new_cols)

    regular, skewed = split_by_hot_keys(df, key, hot_keys_df)
    blocks = _assign_range_blocks(skewed, [key], order_by, num_partitions)
    carry_window = Window.partitionBy(key).orderBy("_block")
    carry_rows = (
        blocks.groupBy(key, "_block")
        .agg(max_by(value_col, struct(*order_by)).alias(value_col))
        .withColumns(
            {
                value_col: lag(value_col).over(carry_window),
                "_next": lead("_block").over(carry_window),
            }
        )
    )
    block_window = Window.partitionBy(key, "_block").orderBy("_own", *order_by)
    is_last = (
        lead("_own").over(block_window).isNull()
        & first("_next").over(block_window).isNull()
    )
    skewed_result = (
        repartition_by_keys(
            _union_carry_rows(blocks, carry_rows), num_partitions, key, "_block"
        )
        .withColumns(
            {previous_col: lag(value_col).over(block_window), "is_last": is_last}
        )
        .filter("_own")
        .select(*df.columns, *new_cols)
    )
    return (
        repartition_by_keys(regular, num_partitions, key)
        .withColumns(new_cols)
        .unionByName(skewed_result)
    )
