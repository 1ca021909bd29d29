"""Intermediate results stored in the cluster's shared folder so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from adtally.storage import folders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_app_scratch_folders: dict[str, str] = {}
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_trackers: ContextVar[tuple[list[DataFrame], ...]] = ContextVar("trackers", default=())


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to the temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def _get_app_scratch_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _app_scratch_folders:
        prefix = f"adtally-{app_id}-"
        _app_scratch_folders[app_id] = folders.create_temp_folder(
            spark, get_shared_folder(spark), prefix
        )
    return _app_scratch_folders[app_id]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch folder, which is deleted on exit."""
    return f"{_get_app_scratch_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once.

    This truncates the lineage and gives the planner accurate size statistics, so the result is
    broadcast if and only if it is small.
    """
    spark = df.sparkSession
    path = folders.create_unique_folder(spark, _get_app_scratch_folder(spark), "step-")
    df.write.mode("append").parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    for tracker in _trackers.get():
        tracker.append(materialized_df)
    return materialized_df


@contextmanager
def tracked_steps() -> Iterator[list[DataFrame]]:
    """Track the DataFrames that this thread materializes but does not release within the block.

    An operator cannot release intermediate results that its output still depends on. The caller
    can release them once that output is written.
    """
    tracked_dfs: list[DataFrame] = []
    token = _trackers.set((*_trackers.get(), tracked_dfs))
    try:
        yield tracked_dfs
    finally:
        _trackers.reset(token)
        tracked_dfs[:] = [df for df in tracked_dfs if df in _materialized_paths]


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from `materialize`. They must not be read afterwards."""
    for df in dfs:
        folders.delete_created_folder(df.sparkSession, _materialized_paths.pop(df))


def replace_materialized(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize the next iteration's result and release the previous one."""
    materialized_df = materialize(next_df)
    release_materialized(previous_df)
    return materialized_df
