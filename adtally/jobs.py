"""Discovery of built-in jobs: functions whose first two parameters are `(spark, data_dir)`."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

JOB_PACKAGES = (
    "accounts",
    "analytics",
    "audits",
    "events",
    "models",
    "plans",
    "streaming",
)


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by function name, in `JOB_PACKAGES` order."""
    modules = [
        import_module(f"{__package__}.{package}.{module.name}")
        for package in JOB_PACKAGES
        for module in iter_modules([str(Path(__file__).parent / package)])
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
