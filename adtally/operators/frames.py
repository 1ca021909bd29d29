"""Helpers for creating, casting, extending and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit

from adtally.schemas import Schema


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema, which the optimizer prunes from any plan."""
    columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
    )
    return spark.sql(f"SELECT {columns} LIMIT 0")


def cast_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns by name, in schema order, and cast them to its types."""
    return df.selectExpr(
        *(f"CAST(`{name}` AS {schema[name]}) AS `{name}`" for name in schema)
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however often it is referenced.

    After `withColumn`, the optimizer inlines the expression into every filter that references it.
    A generator prevents this, while filters on other columns are still pushed down to the scan.
    """
    return df.withColumn(name, explode(array(expr)))


def with_constant_columns(df: DataFrame, **constants: object) -> DataFrame:
    """Add a literal column for each keyword argument."""
    return df.withColumns({name: lit(value) for name, value in constants.items()})


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
