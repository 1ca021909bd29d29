"""Tests for partitioned table writes and recovery from interrupted writes."""

from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, udf

from adtally import DayRange
from adtally.concurrency import run_concurrently
from adtally.operators.frames import with_constant_columns
from adtally.schemas import to_ddl
from adtally.storage import folders
from adtally.storage.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    get_shared_folder,
    replace_materialized,
)
from tests.builders import march_date, collect_sorted_rows
from tests.conftest import Stopped

SCHEMA = {
    "day": "date",
    "platform": "int",
    "id": "string",
    "seq": "int",
    "value": "string",
}
KEY_COLUMNS = ["day", "platform", "id"]


@pytest.fixture
def table(warehouse):
    return warehouse.table("things", SCHEMA, "day", "platform")


@pytest.fixture
def frame(spark):
    def make_df(*rows):
        return spark.createDataFrame(
            [(march_date(day), *rest) for day, *rest in rows], to_ddl(SCHEMA)
        )

    return make_df


def values(table) -> list:
    return [value for (value,) in collect_sorted_rows(table.read(), "value")]


def test_unwritten_table_is_empty_with_declared_schema(table):
    assert table.read().dtypes == list(SCHEMA.items())
    assert table.read().isEmpty()


def test_append_matches_columns_by_name(table, frame):
    df = frame((1, 0, "a", 1, "x"))
    table.append(df)
    table.append(df.select(*reversed(df.columns)))
    assert collect_sorted_rows(table.read()) == [(march_date(1), 0, "a", 1, "x")] * 2


def test_overwrite_replaces_only_partitions_in_input(table, frame):
    table.overwrite_partitions(frame((1, 0, "a", 1, "old"), (1, 1, "a", 1, "kept")))
    table.overwrite_partitions(frame((1, 0, "b", 1, "new")))
    table.overwrite_partitions(frame())
    assert values(table) == ["kept", "new"]


def test_orphaned_files_from_interrupted_first_write_are_not_published(table, frame):
    df = frame((1, 0, "a", 1, "once"))
    task_output_path = f"{table.path}/_temporary/0/task_202403010000_0001_m_000000"
    df.write.partitionBy("day", "platform").parquet(task_output_path)
    table.overwrite_partitions(df)
    assert values(table) == ["once"]


def test_replace_days_clears_partitions_without_new_rows(spark, table, frame):
    old_rows = [
        (day, platform, "a", 1, f"old{day}")
        for day in (1, 2, 3, 4)
        for platform in (0, 1)
    ]
    table.append(frame(*old_rows))
    for _ in range(2):
        table.replace_days(
            DayRange(march_date(2), march_date(3)), frame((2, 0, "a", 1, "new"))
        )
        assert values(table) == ["new", "old1", "old1", "old4", "old4"]
    assert spark.read.parquet(table.path).count() == 5


def test_upsert_repopulates_emptied_table(table, frame):
    table.append(frame((1, 0, "a", 1, "old")))
    table.replace_days({march_date(1)}, frame())
    assert values(table) == []
    table.upsert(frame((1, 0, "a", 1, "again")), KEY_COLUMNS)
    assert values(table) == ["again"]


def test_replacing_one_platform_preserves_the_other(table, frame):
    table.append(frame((1, 0, "a", 1, "gone"), (1, 1, "a", 1, "kept")))
    table.replace(table.read().filter(col("platform") == 0), frame())
    assert values(table) == ["kept"]


def test_read_prunes_partitions_to_requested_days(table, frame):
    table.append(frame((1, 0, "a", 1, "x"), (2, 0, "a", 1, "y")))
    (input_file,) = table.read({march_date(2), march_date(9)}).inputFiles()
    assert "day=2024-03-02" in input_file


def test_upsert_preserves_unmatched_rows_and_matches_null_keys(table, frame):
    table.upsert(
        frame((1, 0, "a", 1, "stays"), (1, 0, None, 1, "old"), (1, 0, "b", 1, "old")),
        KEY_COLUMNS,
    )
    batch_df = frame(
        (1, 0, None, 0, "new"), (1, 0, "b", 0, None), (2, 0, "a", 0, "added")
    )
    for _ in range(2):
        table.upsert(batch_df, KEY_COLUMNS)
        assert values(table) == [None, "added", "new", "stays"]
    assert list(Path(table.path, "_staging").iterdir()) == []


def test_upsert_ignores_an_older_version(table, frame):
    table.upsert(
        frame((1, 0, "a", 5, "newer"), (1, 0, "b", 5, "older")), KEY_COLUMNS, "seq"
    )
    table.upsert(
        frame((1, 0, "a", 4, "late"), (1, 0, "b", 6, "newest")), KEY_COLUMNS, "seq"
    )
    assert values(table) == ["newer", "newest"]


def test_upsert_recovers_partition_lost_in_interrupted_write(
    table, frame, stop_at_write
):
    table.upsert(frame((1, 0, "a", 1, "only stored")), KEY_COLUMNS)
    stop_at_write("things")
    with pytest.raises(Stopped):
        table.upsert(frame((1, 0, "b", 1, "interrupted")), KEY_COLUMNS)
    # Simulate the worst case: Spark has deleted the old partition but not yet moved the new one in.
    shutil.rmtree(Path(table.path, "day=2024-03-01"))

    table.upsert(frame((1, 0, "b", 2, "rerun")), KEY_COLUMNS)
    table.upsert(frame((2, 0, "c", 1, "later")), KEY_COLUMNS)
    assert values(table) == ["later", "only stored", "rerun"]


def test_upsert_evaluates_input_once(spark, table, frame):
    table.upsert(frame((1, 0, "a", 1, "old")), KEY_COLUMNS)
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda day: call_count.add(1) or day, "date")
    df = frame((1, 0, "a", 2, "new"), (2, 0, "a", 2, "added")).withColumn(
        "day", counting_udf("day")
    )
    assert table.upsert(df, KEY_COLUMNS) == {march_date(1), march_date(2)}
    assert (call_count.value, values(table)) == (2, ["added", "new"])


def test_interrupted_rewrite_recovers_retained_rows(table, frame, stop_at_write):
    table.append(frame((1, 0, "a", 1, "carried"), (1, 0, "b", 1, "dropped")))
    stored_df = table.read_for_change()
    stop_at_write("things")
    with pytest.raises(Stopped):
        table.rewrite(stored_df, stored_df.filter("id = 'a'"))
    shutil.rmtree(Path(table.path, "day=2024-03-01"))
    assert collect_sorted_rows(table.read_for_change(), "value") == [("carried",)]


def test_cleanup_deletes_replaced_materialization_and_rejects_unowned_folders(
    spark, tmp_path
):
    original_df = materialize(spark.range(3))
    files = original_df.inputFiles()
    assert replace_materialized(original_df, original_df.filter("id > 0")).count() == 2
    assert not any(folders.exists(spark, file) for file in files)
    with pytest.raises(ValueError, match="not a folder made in this run"):
        folders.delete_created_folder(spark, str(tmp_path))


def test_publish_rejects_existing_target_and_unowned_source(spark, tmp_path):
    target = str(tmp_path / "target")
    first, second = (
        folders.create_unique_folder(spark, str(tmp_path)) for _ in range(2)
    )
    for folder in (first, second):
        Path(folder, "piece").write_text(folder)
    folders.publish(spark, first, "piece", target)
    with pytest.raises(FileExistsError):
        folders.publish(spark, second, "piece", target)
    with pytest.raises(ValueError, match="not a folder made in this run"):
        folders.publish(spark, target, "piece", first)
    assert Path(target, "piece").read_text() == first


def test_large_partition_is_written_by_multiple_tasks(spark, table, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"})
    df = spark.range(0, 50_000, numPartitions=8).selectExpr(
        "id", "md5(string(id)) AS value"
    )
    table.append(with_constant_columns(df, day="2024-03-01", platform=0, seq=1))
    assert len(table.read().inputFiles()) > 3
    assert table.read().count() == 50_000


def session_stub(master: str, settings: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_cluster_requires_configured_shared_folder():
    configured_session = session_stub(
        "yarn", {SHARED_FOLDER_SETTING: "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(session_stub("yarn", {}))


def test_run_concurrently_waits_for_writes_before_raising(spark, table, frame):
    def fail():
        raise Stopped

    with pytest.raises(Stopped):
        run_concurrently(
            spark, fail, lambda: table.append(frame((1, 0, "a", 1, "written")))
        )
    assert values(table) == ["written"]
