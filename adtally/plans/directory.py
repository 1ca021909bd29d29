"""Directory of accounts, campaigns, ad sets and ads across all networks, with current names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, isnotnull, struct, when

from adtally.operators.frames import union_by_name
from adtally.plans.search import uncorrected_search_rows
from adtally.plans.social import social_rows
from adtally.plans.story import story_rows
from adtally.sources.feeds import Feeds
from adtally.storage.warehouse import Warehouse

LEVELS = ("account", "campaign", "adset", "ad")
_ENTITY = ["network", "level", "entity_id"]


def _extract_network_entities(
    df: DataFrame, network: str, levels: Sequence[str]
) -> DataFrame:
    parent_exprs = ["string(NULL)", *(f"{level}_id" for level in levels)]
    stack_args = ", ".join(
        f"'{level}', {level}_id, {level}_name, {parent_expr}"
        for level, parent_expr in zip(levels, parent_exprs, strict=False)
    )
    stack_expr = (
        f"stack({len(levels)}, {stack_args}) AS (level, entity_id, name, parent_id)"
    )
    occurrences = df.selectExpr(f"'{network}' AS network", "stats_day", stack_expr)
    return occurrences.dropna(subset="entity_id")


def extract_entity_occurrences(
    search: DataFrame, social: DataFrame, story: DataFrame
) -> DataFrame:
    """Unpivot each network row to one row per id, with its `level`, `name`, `parent_id` and day."""
    story = story.selectExpr(
        "day AS stats_day",
        "ad_account_id AS account_id",
        "string(NULL) AS account_name",
        "campaign_id",
        "name AS campaign_name",
    )
    return union_by_name(
        [
            _extract_network_entities(search, "search", LEVELS[:2]),
            _extract_network_entities(social, "social", LEVELS),
            _extract_network_entities(story, "story", LEVELS[:2]),
        ]
    )


def entity_directory(occurrences: DataFrame) -> DataFrame:
    """Return each entity's latest non-null name and parent, breaking ties by greatest value."""
    latest_exprs = (
        F.max(when(isnotnull(column), struct("stats_day", column)))[column].alias(
            column
        )
        for column in ("name", "parent_id")
    )
    variants = occurrences.groupBy(*_ENTITY, "name", "parent_id").agg(
        F.min("stats_day").alias("first_day"), F.max("stats_day").alias("stats_day")
    )
    return variants.groupBy(*_ENTITY).agg(
        *latest_exprs,
        count_distinct("name").alias("name_count"),
        F.min("first_day").alias("first_day"),
        F.max("stats_day").alias("last_day"),
    )


def ad_entity_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the directory of accounts, campaigns, ad sets and ads, and return the stored table."""
    network_dfs = Feeds(spark, data_dir).derive(
        uncorrected_search_rows, social_rows, story_rows
    )
    table = Warehouse.scratch(spark).entity_directory
    table.replace(
        table.read(), entity_directory(extract_entity_occurrences(*network_dfs))
    )
    return table.read()
