"""Streaming job state persisted between micro-batches, partitioned by day."""

from __future__ import annotations

from collections.abc import Container
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from adtally.operators.frames import with_constant_columns
from adtally.storage.table import Table

LANES = 16


@dataclass(frozen=True)
class Journal:
    """A table that records the rows contributed by each micro-batch.

    Batches are assigned round-robin to `LANES` partitions per day, and each merges its rows with
    those already in its partition. This bounds the folders and files per day as batches accumulate.
    """

    table: Table

    def record(
        self, rows: DataFrame, days: Container[date], batch_id: int
    ) -> DataFrame:
        """Write a batch's rows for `days`, replacing any previous attempt, and return them."""
        lane = batch_id % LANES
        batch_df = with_constant_columns(rows, batch_id=batch_id, lane=lane).select(
            *self.table.schema
        )
        if batch_id < LANES:
            self.table.overwrite_partitions(batch_df)
        else:
            existing_df = self.read(days).filter(col("lane") == lane)
            prior_batches_df = existing_df.filter(col("batch_id") < batch_id)
            self.table.rewrite(existing_df, prior_batches_df.unionByName(batch_df))
        return self.read(days).filter(
            (col("lane") == lane) & (col("batch_id") == batch_id)
        )

    def read(self, days: Container[date] | None = None) -> DataFrame:
        """Read the rows for `days`, including their `batch_id`."""
        return self.table.read_for_change(days)

    def record_unseen(
        self, events: DataFrame, days: Container[date], batch_id: int
    ) -> DataFrame:
        """Deduplicate events within and across batches, then record and return the new ones.

        Duplicates share the same day, so only the event IDs for `days` are read, regardless of how
        late a duplicate arrives or how large the journal is.
        """
        seen_ids_df = (
            self.read(days).filter(col("batch_id") < batch_id).select("event_id")
        )
        return self.record(
            events.distinct().join(seen_ids_df, "event_id", "left_anti"), days, batch_id
        )
