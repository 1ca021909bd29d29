"""The configured managers of the search network, whose own reports must not be loaded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from adtally.functions.codes import normalize_account_id
from adtally.operators.joins import join_lookup


def get_configured_managers(df: DataFrame) -> DataFrame:
    """Return the distinct `mcc` values, with dashes removed, as a `manager` column."""
    return df.select(normalize_account_id(col("mcc")).alias("manager")).distinct()


def create_managers_df(spark: SparkSession, manager_ids: Sequence[str]) -> DataFrame:
    """Create a DataFrame of distinct, normalized `manager` IDs from IDs with or without dashes."""
    manager_id = explode(lit(list(manager_ids)).cast("array<string>"))
    return get_configured_managers(spark.range(1).select(manager_id.alias("mcc")))


def exclude_managers(df: DataFrame, managers: DataFrame) -> DataFrame:
    """Drop rows whose `account_id` matches a manager ID, ignoring dashes."""
    keyed_df = df.withColumn("manager", normalize_account_id(col("account_id")))
    return join_lookup(keyed_df, managers, ["manager"], "left_anti").drop("manager")
