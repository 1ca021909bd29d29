"""Reader for the social network's insight records in JSON Lines format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.schemas import FEEDS, to_ddl


def read_insights_json(spark: SparkSession, path: str) -> DataFrame:
    """Read one record per line as the `social_insights` feed.

    The fetcher adds `seq` and `fetched_at` to each record. Missing keys, such as the action lists
    of an ad with no engagement, are null, and unknown keys are ignored. Numbers keep their
    original string representation. Malformed JSON fails the job, because the line cannot be
    traced to an account and day to refetch.
    """
    return spark.read.schema(to_ddl(FEEDS["social_insights"])).json(
        path, mode="FAILFAST"
    )
