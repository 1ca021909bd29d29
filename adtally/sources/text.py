"""Text file reader that adds source file metadata to each line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally import schemas
from adtally.operators.frames import cast_to_schema, create_empty_df

# Sort keys that restore a file's line order, even when the file is split across tasks.
LINE_ORDER = ("split_start", "place_in_split")

_LINE_SCHEMA = {
    **schemas.texts("line", "path"),
    "modified_at": "timestamp",
    **schemas.counts(*LINE_ORDER),
}


def read_lines(
    spark: SparkSession,
    path: str,
    partition_schema: schemas.Schema | None = None,
    line_sep: str | None = None,
) -> DataFrame:
    """Read each `line` with its file's `path` and `modified_at`, and its position in the file.

    `partition_schema` declares the partition columns encoded as `name=value` folders in the path.
    Lines are split on `line_sep` or, by default, on any line ending.
    """
    partition_schema = partition_schema or {}
    raw = spark.read.schema(
        schemas.to_ddl(schemas.texts("value", *partition_schema))
    ).text(path, lineSep=line_sep)
    if raw.isEmpty():
        return create_empty_df(spark, {**_LINE_SCHEMA, **partition_schema})
    lines = raw.selectExpr(
        "value AS line",
        "_metadata.file_path AS path",
        "_metadata.file_modification_time AS modified_at",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS place_in_split",
        *partition_schema,
    )
    return cast_to_schema(lines, {**_LINE_SCHEMA, **partition_schema})
