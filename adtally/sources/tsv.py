"""Reader and writer for headerless TSV, used to export tables to other systems.

Values are backslash-escaped, as database bulk loaders expect, instead of quoted. A record is
therefore always one line, files are splittable, and null is distinct from the empty string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    replace,
    size,
    split,
    transform,
    when,
)

from adtally.operators.frames import with_column_evaluated_once
from adtally.schemas import Schema
from adtally.sources.text import read_lines
from adtally.storage.table import partitioned_writer

NULL = r"\N"

# Escapes other than the doubled backslash. The BOM is escaped because readers strip a leading one.
_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r", "\N{BYTE ORDER MARK}": r"\B"}


def _escape(value: Column) -> Column:
    for character, escape in {"\\": r"\\", **_ESCAPES}.items():
        value = replace(value, lit(character), lit(escape))
    return coalesce(value, lit(NULL))


def _unescape(field: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        for character, escape in _ESCAPES.items():
            segment = replace(segment, lit(escape), lit(character))
        return segment

    # Split on doubled backslashes first so they are not read as the start of an escape sequence.
    unescaped = array_join(transform(split(field, r"\\\\"), unescape_segment), "\\")
    return when(~field.contains("\\"), field).when(field != NULL, unescaped)


def write_tsv(df: DataFrame, folder: str, partition_column: str) -> None:
    """Write UTF-8 TSV partitioned by `partition_column`, overwriting the partitions present in `df`."""
    values = array(
        *(col(name).cast("string") for name in df.columns if name != partition_column)
    )
    lines = df.select(array_join(transform(values, _escape), "\t"), partition_column)
    partitioned_writer(lines, [partition_column]).mode("overwrite").text(folder)


def read_typed_tsv(
    spark: SparkSession, folder: str, schema: Schema, partition_column: str
) -> DataFrame:
    """Read TSV fields into `schema` by position. A line with the wrong field count fails the job."""
    names = [name for name in schema if name != partition_column]
    lines = read_lines(spark, folder, {partition_column: schema[partition_column]})
    fields = split("line", "\t")
    validated = when(
        size(fields) == len(names), transform(fields, _unescape)
    ).otherwise(raise_error(concat(lit(f"expected {len(names)} fields in: "), "line")))
    casts = [
        f"CAST(fields[{index}] AS {schema[name]}) AS `{name}`"
        for index, name in enumerate(names)
    ]
    return (
        with_column_evaluated_once(lines, "fields", validated)
        .selectExpr(*casts, partition_column)
        .select(*schema)
    )
