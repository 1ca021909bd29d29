"""Helpers for the social network's action lists: arrays of (action_type, value) string structs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    get,
    lit,
    reverse,
    size,
    struct,
    when,
)

from adtally.functions.parsing import COUNT_TYPE, parse_number


def action_count(actions: Column, action_type: str) -> Column:
    """Return the count from the last entry of `action_type`, or 0 if missing or malformed.

    The entry is looked up by position, because a higher-order function would disable whole-stage
    code generation for the entire projection.
    """
    position_from_end = array_position(
        reverse(actions["action_type"]), action_type
    ).cast("int")
    value = get(actions, size(actions) - position_from_end)["value"]
    return coalesce(parse_number(value, COUNT_TYPE), lit(0))


def pivot_actions(actions: Column, unique_actions: Column) -> dict[str, Column]:
    """Pivot the action lists into the social table's four action count columns."""
    return {
        "action_video_view": action_count(actions, "video_view"),
        "action_mobile_app_install": action_count(actions, "mobile_app_install"),
        "action_link_click": action_count(actions, "link_click"),
        "uniq_action_link_click": action_count(unique_actions, "link_click"),
    }


def build_action_list(counts: Mapping[str, Column]) -> Column:
    """Build an action list from per-type counts, sorted by action type and omitting zeros."""
    entries = [
        when(
            count > 0,
            struct(
                lit(action_type).alias("action_type"),
                count.cast("string").alias("value"),
            ),
        )
        for action_type, count in sorted(counts.items())
    ]
    return array_compact(array(*entries))
