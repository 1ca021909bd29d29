"""Folder operations on any Hadoop-compatible file system configured for Spark."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

_created_folders: set[str] = set()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified, percent-encoded URI for use by other tools."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def create_unique_folder(spark: SparkSession, parent: str, prefix: str = "") -> str:
    """Create a uniquely named folder under `parent` and return its path."""
    folder = f"{parent}/{prefix}{uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    _created_folders.add(folder)
    return folder


def delete_created_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder created by `create_unique_folder` in this run. Raise for any other path."""
    if folder not in _created_folders:
        raise ValueError(f"not a folder made in this run: {folder}")
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)
    _created_folders.remove(folder)


def publish(spark: SparkSession, folder: str, name: str, target: str) -> None:
    """Move `name` from a folder created by `create_unique_folder` into `target`, without overwriting."""
    if folder not in _created_folders:
        raise ValueError(f"not a folder made in this run: {folder}")
    file_system, destination = _resolve_hadoop_path(spark, f"{target}/{name}")
    if file_system.exists(destination):
        raise FileExistsError(f"{target}/{name}")
    file_system.mkdirs(destination.getParent())
    if not file_system.rename(
        _resolve_hadoop_path(spark, f"{folder}/{name}")[1], destination
    ):
        raise OSError(f"could not move {folder}/{name} to {target}")


def create_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a temporary folder that is deleted when the application exits."""
    folder = create_unique_folder(spark, parent, prefix)
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def working_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new folder that is deleted on success and kept for recovery on failure."""
    folder = create_unique_folder(spark, parent)
    yield folder
    delete_created_folder(spark, folder)
