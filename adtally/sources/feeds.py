"""Access to the jobs' input feeds and lookup tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from adtally import schemas
from adtally.concurrency import run_concurrently
from adtally.operators.frames import cast_to_schema


@dataclass(frozen=True)
class Feeds:
    """Reader for a folder with one Parquet dataset, `<name>.parquet`, per feed and lookup.

    `feeds["social_insights"]` reads that dataset with its declared schema.
    """

    spark: SparkSession
    folder: str
    fetched_from: datetime | None = None
    fetched_before: datetime | None = None
    substitutes: Mapping[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        schema = schemas.FEEDS[name]
        if name in self.substitutes:
            df = cast_to_schema(self.substitutes[name], schema)
        else:
            df = self.spark.read.schema(schemas.to_ddl(schema)).parquet(
                self._path(name)
            )
        if self.fetched_from and "fetched_at" in schema:
            df = df.filter(col("fetched_at") >= lit(self.fetched_from))
        if self.fetched_before and "fetched_at" in schema:
            df = df.filter(col("fetched_at") < lit(self.fetched_before))
        return df

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def require_columns(self, name: str) -> None:
        """Raise if a feed's files lack declared columns, which would silently be read as null."""
        if name not in self.substitutes:
            missing = (
                schemas.FEEDS[name].keys()
                - self.spark.read.parquet(self._path(name)).columns
            )
            if missing:
                raise ValueError(
                    f"{name} lacks the columns {', '.join(sorted(missing))}"
                )

    def derive(self, *transforms: Callable[[Feeds], DataFrame]) -> list[DataFrame]:
        """Apply transforms to the feeds concurrently, since each may trigger a small Spark job."""
        return run_concurrently(
            self.spark, *(partial(transform, self) for transform in transforms)
        )

    def since(self, start_time: datetime) -> Feeds:
        """Filter to deliveries fetched at or after `start_time`, for `apply_deliveries` to load."""
        return replace(self, fetched_from=start_time)

    def as_of(self, cutoff: datetime) -> Feeds:
        """Filter to deliveries fetched before `cutoff`. Lookups have no history and are unaffected."""
        return replace(self, fetched_before=cutoff)

    def using(self, **overrides: DataFrame) -> Feeds:
        """Override tables with DataFrames from another source, such as raw files or a database."""
        unknown = overrides.keys() - schemas.FEEDS.keys()
        if unknown:
            raise ValueError(f"no such feed or lookup: {', '.join(sorted(unknown))}")
        return replace(self, substitutes={**self.substitutes, **overrides})
