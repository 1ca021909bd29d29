"""Shared fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from adtally import Feeds, Warehouse, build_session
from adtally.storage.table import Table
from tests.builders import write_feeds
from tests.messy import MessyFeedGenerator


class Stopped(Exception):
    """Raised to simulate a killed process."""


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "3g",
            # Test jobs are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_rows() -> dict[str, list[dict]]:
    return MessyFeedGenerator(0).feeds()


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory, messy_rows) -> str:
    return write_feeds(tmp_path_factory.mktemp("messy"), **messy_rows)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def finished_checks() -> dict[Callable, dict[str, Future]]:
    return {}


@pytest.fixture
def for_each_name(
    request: pytest.FixtureRequest, finished_checks
) -> Callable[[Callable], None]:
    """Run a check concurrently for all selected `name` parameters; each test reports its own result.

    Jobs on data this small spend most of their time waiting, so several can run in parallel.
    """

    def run_check(check: Callable[[str], None]) -> None:
        if request.function not in finished_checks:
            test_cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            names = [item.callspec.params["name"] for item in test_cases]
            with ThreadPoolExecutor(max_workers=4) as pool:
                finished_checks[request.function] = {
                    n: pool.submit(check, n) for n in names
                }
        finished_checks[request.function][request.node.callspec.params["name"]].result()

    return run_check


@pytest.fixture
def make_feeds(spark: SparkSession, tmp_path: Path) -> Callable[..., Feeds]:
    """Return a factory that builds `Feeds` from rows keyed by feed name. Omitted feeds are empty."""
    counter = count()
    return lambda **rows: Feeds(
        spark, write_feeds(tmp_path / f"feeds{next(counter)}", **rows)
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for the duration of a test."""
    original_conf = spark.conf.getAll
    changed_keys = set()

    def apply_settings(settings: dict[str, str]) -> None:
        changed_keys.update(settings)
        for key, value in settings.items():
            spark.conf.set(key, value)

    yield apply_settings
    for key in changed_keys:
        if key in original_conf:
            spark.conf.set(key, original_conf[key])
        else:
            spark.conf.unset(key)


@pytest.fixture
def written_plans(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch, capsys
) -> list[str]:
    """Capture the physical plan of every DataFrame written, including intermediate results."""
    dataframe_cls, plans = type(spark.range(0)), []
    get_writer = dataframe_cls.write.fget

    def capture_plan(df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return get_writer(df)

    monkeypatch.setattr(dataframe_cls, "write", property(capture_plan))
    return plans


@pytest.fixture
def stop_at_write(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Make the next write to the named table fail, either before or after it commits."""
    original_write = Table.overwrite_partitions

    def inject_failure(table_name: str, after: bool = False) -> None:
        def failing_write(table: Table, rows) -> None:
            if not table.path.endswith(f"/{table_name}"):
                original_write(table, rows)
                return
            monkeypatch.setattr(Table, "overwrite_partitions", original_write)
            if after:
                original_write(table, rows)
            raise Stopped(table_name)

        monkeypatch.setattr(Table, "overwrite_partitions", failing_write)

    return inject_failure
