"""Shared streaming job infrastructure: the landing folder source, checkpoints and journals."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adtally import schemas
from adtally.storage.warehouse import Warehouse
from adtally.streaming.journal import Journal


def read_landing_stream(
    spark: SparkSession,
    feed: str,
    landing_path: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a landing folder as a stream with the feed's schema, processing each file once.

    Files are tracked by name, so a restatement must use a new file name.
    """
    reader = spark.readStream.schema(schemas.to_ddl(schemas.FEEDS[feed])).format(
        file_format
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark ignores files much older than the newest, which could skip backfill files.
    return reader.load(landing_path, recursiveFileLookup=True, maxFileAge="36500d")


class StreamJob(ABC):
    """Base class for jobs that apply one feed's micro-batches to a warehouse.

    The checkpoint and journals are stored in `streams/<name>` and are only valid together. An event
    log job sees only the events streamed to it, so load historical events with `backfill`.
    """

    name: str
    feed: str
    output_mode = "append"

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.checkpoint = f"{warehouse.root}/streams/{self.name}/checkpoint"
        self.landing = f"{warehouse.root}/streams/{self.name}/landing"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches `foreachBatch`."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the warehouse tables. Implementations must be idempotent."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without an interval (e.g. `5 minutes`), stop once caught up."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(stream_df)
            .writeStream.foreachBatch(self.apply)
            .trigger(**trigger)
        )
        return writer.start(
            outputMode=self.output_mode, checkpointLocation=self.checkpoint
        )

    def journal(self, name: str, schema: schemas.Schema) -> Journal:
        """Return the named journal for this job. `schema` must include `stats_day`."""
        path = f"streams/{self.name}/{name}"
        schema = {**schema, **schemas.counts("batch_id", "lane")}
        return Journal(self.warehouse.table(path, schema, "stats_day", "lane"))

    def part_name(self, batch_id: int) -> str:
        """Return the `part` label for the rows of a delivery that arrive in this batch."""
        return f"{self.name}_{batch_id}"
