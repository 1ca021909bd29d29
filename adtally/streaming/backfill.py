"""Backfill a streaming job from an archived feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, when

from adtally.storage import folders
from adtally.streaming.job import StreamJob, read_landing_stream


def arrival_time_bucket(archive_df: DataFrame, num_buckets: int) -> Column:
    """Assign each row to an equal-width arrival time bucket. Null timestamps go to bucket 0."""
    arrival_micros = unix_micros(
        "received_at" if "received_at" in archive_df.columns else "fetched_at"
    )
    start, end = (
        archive_df.select(F.min(arrival_micros), F.max(arrival_micros) + 1)
        .fillna(0)
        .first()
    )
    boundaries = (
        start + (end - start) * i // num_buckets for i in range(1, num_buckets)
    )
    return sum(
        (when(arrival_micros >= boundary, 1).otherwise(0) for boundary in boundaries),
        lit(0),
    )


def backfill(job: StreamJob, archive_df: DataFrame, batches: int = 3) -> None:
    """Replay an archive in chunks, running the job until it catches up after each one.

    All chunks are staged next to `job.landing` in a single pass, then moved into it one at a time.
    Live files can land afterwards. Each chunk is published atomically and only once, so an
    interrupted backfill can safely be rerun.
    """
    spark = job.spark
    chunks = [f"backfill={i}" for i in range(batches)]
    landed_chunks = folders.children(spark, job.landing)
    with folders.working_folder(spark, f"{job.landing}-staging") as staging_path:
        if pending_buckets := [
            i for i, chunk in enumerate(chunks) if chunk not in landed_chunks
        ]:
            bucketed_df = archive_df.withColumn(
                "backfill", arrival_time_bucket(archive_df, batches)
            )
            writer = bucketed_df.filter(
                col("backfill").isin(pending_buckets)
            ).write.partitionBy("backfill")
            writer.mode("append").parquet(staging_path)
        for chunk in chunks:
            if folders.exists(spark, f"{staging_path}/{chunk}"):
                folders.publish(spark, staging_path, chunk, job.landing)
            if folders.exists(spark, f"{job.landing}/{chunk}"):
                job.start(
                    read_landing_stream(spark, job.feed, job.landing)
                ).awaitTermination()
