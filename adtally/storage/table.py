"""A partitioned Parquet table with append, overwrite and upsert operations.

Parquet files are immutable, so updates overwrite whole partitions and leave all others untouched.
Updates are not atomic across partitions, but they are idempotent, and a retry completes an
interrupted one. Concurrent writers are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Container, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit

from adtally.operators.frames import cast_to_schema, create_empty_df
from adtally.operators.latest import get_latest_per_key
from adtally.schemas import Schema, to_ddl
from adtally.storage import folders
from adtally.storage.scratch import materialize, release_materialized

_COMPLETE, _APPLIED = "_COMPLETE", "_APPLIED"


def collect_distinct_days(df: DataFrame, day_col: str = "stats_day") -> set[date]:
    """Collect the distinct non-null days. The result stays small regardless of data volume."""
    return {row[0] for row in df.select(day_col).dropna().distinct().collect()}


def partitioned_writer(df: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    """Return a rebalanced writer: small partitions get one file, large ones span several tasks."""
    writer = df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
    return writer.option("partitionOverwriteMode", "dynamic")


@dataclass(frozen=True)
class Table:
    """A folder of Parquet files with a declared schema, partitioned by `partition_by`.

    Partition values must be dates, codes or simple labels, never null or free text from a feed.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: Sequence[str]

    def read(self, days: Container[date] | None = None) -> DataFrame:
        """Read the table, returning an empty DataFrame if it has never been written.

        `days` prunes on the first partition column. Only matching folders are listed, so the cost
        of reading one day does not grow with the table's history.
        """
        return self._read_folders(self._folders(days))

    def read_for_change(self, days: Container[date] | None = None) -> DataFrame:
        """Recover any interrupted `rewrite` or `upsert`, then `read`. For the writer's use only."""
        self._finish_stopped_changes()
        return self.read(days)

    def days_with(self, value: object) -> set[date]:
        """Return the days that have a folder for `value` of the second partition column."""
        paths = folders.glob_paths(self.spark, self._folder_of(["*", value]))
        return {
            date.fromisoformat(path.split("/")[-2].partition("=")[2]) for path in paths
        }

    def read_partition(self, value: object) -> DataFrame:
        """Read the top-level partition for `value` without listing any other partition."""
        path = self._folder_of([value])
        return self._read_folders([path] if folders.exists(self.spark, path) else [])

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name. This is the only write that is not idempotent."""
        self._writer(df).mode("append").parquet(self.path)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`. An empty DataFrame changes nothing."""
        if folders.exists(self.spark, self.path):
            self._writer(df).mode("overwrite").parquet(self.path)
        else:
            # Append mode commits with far fewer renames. It is only safe in a new folder, because
            # it would also commit any files left behind by a killed append.
            self.append(df)

    def replace(self, existing_df: DataFrame, new_df: DataFrame) -> None:
        """Replace `existing_df`, a selection of whole partitions from `read`, with `new_df`.

        Selected partitions with no rows in `new_df` are truncated.
        """
        old_files = self._files(existing_df)
        partitions_df = existing_df.select(
            *(col(name).cast("string") for name in self.partition_by)
        )
        partitions = (
            set(map(tuple, partitions_df.distinct().collect())) if old_files else set()
        )
        self._replace(
            {partition: old_files[partition] for partition in partitions}, new_df
        )

    def replace_days(self, days: Container[date], df: DataFrame) -> None:
        """Replace the partitions for `days`, truncating any that have no rows in `df`."""
        self._replace(self._files(self.read(days)), df)

    def replace_partition(self, value: object, df: DataFrame) -> None:
        """Replace the entire top-level partition for `value` with `df`."""
        partition_df = df.withColumn(self.partition_by[0], lit(value))
        self._replace(self._files(self.read_partition(value)), partition_df)

    def rewrite(self, existing_df: DataFrame, new_df: DataFrame) -> None:
        """Like `replace`, but `new_df` may depend on `existing_df`, read with `read_for_change`.

        Rows are staged before their source is overwritten, so an interruption cannot lose data.
        """
        if not self._files(existing_df):
            self.overwrite_partitions(new_df)
            return
        with self._staged(new_df) as staged_df:
            self.replace(existing_df, staged_df)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], version_col: str | None = None
    ) -> set[date]:
        """Insert new keys, update matching ones and keep all other rows. Return the affected days.

        `df` must have one row per key and is computed once. `keys` must include the partition
        columns, and matching is null-safe. With `version_col`, an existing row is only replaced by
        one with an equal or higher version. The merged partitions are staged as in `rewrite`.
        """
        self._finish_stopped_changes()
        if not self._folders():
            self.overwrite_partitions(df)
            return {
                date.fromisoformat(path.rpartition("=")[2]) for path in self._folders()
            }
        incoming_df = materialize(df.select(*self.schema, lit(True).alias("incoming")))
        affected_days = collect_distinct_days(incoming_df, self.partition_by[0])
        if self._folders(affected_days):
            existing_df = self.read(affected_days).withColumn("incoming", lit(False))
            order_by = [version_col, "incoming"] if version_col else ["incoming"]
            with self._staged(
                get_latest_per_key(existing_df.unionByName(incoming_df), keys, order_by)
            ) as merged_df:
                self.overwrite_partitions(merged_df)
        else:
            self.overwrite_partitions(incoming_df)
        release_materialized(incoming_df)
        return affected_days

    def _files(self, df: DataFrame) -> dict[tuple[str, ...], str]:
        """Map each of this table's partitions in `df.inputFiles()` to one of its file names."""
        partition_pattern = "".join(f"{name}=([^/]+)/" for name in self.partition_by)
        file_pattern = re.compile(
            rf"/{re.escape(self.path.rpartition('/')[2])}/{partition_pattern}([^/]+)$"
        )
        matches = (file_pattern.search(path) for path in df.inputFiles())
        return {match.groups()[:-1]: match.groups()[-1] for match in matches if match}

    def _replace(self, old_files: dict[tuple[str, ...], str], df: DataFrame) -> None:
        """Write `df`, then truncate partitions whose old file remains, to avoid recomputing `df`."""
        self.overwrite_partitions(df)
        for partition, file_name in old_files.items():
            if folders.exists(self.spark, f"{self._folder_of(partition)}/{file_name}"):
                self._overwrite_with_nothing(partition)

    @property
    def _staging(self) -> str:
        return f"{self.path}/_staging"

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[DataFrame]:
        with folders.working_folder(self.spark, self._staging) as staging_path:
            cast_to_schema(df, self.schema).write.parquet(f"{staging_path}/rows")
            folders.touch(self.spark, f"{staging_path}/{_COMPLETE}")
            yield self._reader().parquet(f"{staging_path}/rows")
            folders.touch(self.spark, f"{staging_path}/{_APPLIED}")

    def _finish_stopped_changes(self) -> None:
        for name in folders.children(self.spark, self._staging):
            staging_path = f"{self._staging}/{name}"
            markers = folders.children(self.spark, staging_path)
            if _COMPLETE in markers and _APPLIED not in markers:
                self.overwrite_partitions(
                    self._reader().parquet(f"{staging_path}/rows")
                )
                folders.touch(self.spark, f"{staging_path}/{_APPLIED}")

    def _folders(self, days: Container[date] | None = None) -> list[str]:
        prefix = f"{self.partition_by[0]}="
        return [
            f"{self.path}/{name}"
            for name in folders.children(self.spark, self.path)
            if name.startswith(prefix)
            and (days is None or date.fromisoformat(name.removeprefix(prefix)) in days)
        ]

    def _read_folders(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return (
            self._reader()
            .option("basePath", self.path)
            .parquet(*paths)
            .select(*self.schema)
        )

    def _folder_of(self, partition_values: Sequence[object]) -> str:
        segments = (
            f"{name}={str(value).lower() if isinstance(value, bool) else value}"
            for name, value in zip(self.partition_by, partition_values, strict=False)
        )
        return "/".join([self.path, *segments])

    def _overwrite_with_nothing(self, partition: Sequence[str]) -> None:
        """Truncate one partition, targeting only its parent folder to limit Spark's file listing."""
        *parent_cols, leaf_col = self.partition_by
        empty_df = create_empty_df(self.spark, self.schema).drop(*parent_cols)
        self.spark.sql(
            f"INSERT OVERWRITE {{target}} PARTITION ({leaf_col} = :value) SELECT * FROM {{nothing}}",
            args={"value": partition[-1]},
            target=self.spark.read.schema(empty_df.schema).parquet(
                self._folder_of(partition[:-1])
            ),
            nothing=empty_df.drop(leaf_col),
        )

    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(to_ddl(self.schema))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return partitioned_writer(cast_to_schema(df, self.schema), self.partition_by)
