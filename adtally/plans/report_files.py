"""Read provider feeds directly from folders of downloaded CSV files."""

from __future__ import annotations

from adtally import schemas
from adtally.sources.feeds import Feeds
from adtally.sources.provider_csv import read_report_csv
from adtally.storage.scratch import materialize
from adtally.storage.table import Table
from adtally.storage.warehouse import Warehouse


def refused_files(warehouse: Warehouse) -> Table:
    """Return the table of files rejected in the last read of each feed's folder, with reasons."""
    schema = {
        **schemas.texts("path", "header", "reason"),
        **schemas.DOWNLOAD,
        "feed": "string",
    }
    return warehouse.table("quarantine/refused_files", schema, "feed")


def with_report_files(
    feeds: Feeds, warehouse: Warehouse, feed_name: str, folder: str
) -> Feeds:
    """Return `feeds` with one provider report read from CSV files, and record rejected files.

    The CSV is parsed once and materialized in a columnar format, so each pass of the load reads
    only the columns it needs.
    """
    files = read_report_csv(feeds.spark, folder, feed_name)
    refused_files(warehouse).replace_partition(feed_name, files.refused)
    return feeds.using(**{feed_name: materialize(files.rows)})
