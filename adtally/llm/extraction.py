"""Main text extraction from web pages using per-site wrapper induction."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, islice, repeat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    greatest,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from adtally.llm.dom import parse_page
from adtally.llm.frames import materialize_and_clean_shuffle, repartition_by_keys
from adtally.llm.wrappers import SiteTemplate
from adtally.operators.joins import join_lookup

_BATCH_ROWS = 256


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or an empty string if it has none."""
    host = regexp_extract(
        url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)", 1
    )
    return lower(coalesce(host, lit("")))


def extract_cohort_texts(pages: Iterable[dict]) -> Iterator[dict]:
    """Replace `html` with the extracted `text` in sorted rows, one `host` and `cohort` at a time.

    Duplicate rows always share a cohort, so they are counted rather than buffered and parsed again.
    """
    page_counts = (
        (page, sum(1 for _ in duplicates)) for page, duplicates in groupby(pages)
    )
    for (host, _), cohort in groupby(
        page_counts, key=lambda item: (item[0]["host"], item[0]["cohort"])
    ):
        for members in [list(cohort)] if host else ([member] for member in cohort):
            texts = SiteTemplate(
                [parse_page(page.pop("html")) for page, _ in members]
            ).texts()
            for (page, count), text in zip(members, texts, strict=True):
                yield from repeat(page | {"text": text}, count)


def extract_main_text(
    pages: DataFrame,
    cohort_pages: int = 64,
    cohort_bytes: int = 8 << 20,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each page's id, URL and main `text`, extracted with a site template from `wrappers`.

    A host's pages are hash-partitioned into cohorts of about `cohort_pages` pages or `cohort_bytes`
    bytes, so a large host cannot overload a task. Every page is parsed in full and contributes to
    the template used to extract it. Character references are decoded, whitespace is collapsed to
    single spaces, and blocks are joined in page order.

    Null or empty HTML produces empty text. A page that has no host, or is its host's only page, has
    nothing to compare against and is extracted using only its own markup and text. Duplicate rows
    are preserved, and copies of an article do not cause it to be treated as boilerplate. Other
    columns are ignored, and empty input produces an empty result.
    """
    columns = {"id": col(id_col), "url": col(url_col), "host": extract_host(url_col)}
    columns["html"] = coalesce(col(html_col), lit(""))
    projected_df = pages.select(*(value.alias(name) for name, value in columns.items()))
    num_cohorts = greatest(
        F.count("*") / cohort_pages, F.sum(octet_length("html")) / cohort_bytes
    )
    large_hosts_df = materialize_and_clean_shuffle(
        projected_df.groupBy("host")
        .agg(ceil(num_cohorts).alias("cohorts"))
        .where("cohorts > 1")
    )
    cohort = pmod(xxhash64("id", "url", "html"), coalesce("cohorts", lit(1)))
    cohorts_df = join_lookup(projected_df, large_hosts_df, ["host"]).select(
        *columns, cohort.alias("cohort")
    )
    schema = projected_df.selectExpr("id", "url", "html AS text").schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, _BATCH_ROWS)
            for batch in batches
            for start in range(0, len(batch), _BATCH_ROWS)
        )
        extracted = extract_cohort_texts(
            page for chunk in chunks for page in chunk.to_pylist()
        )
        while output_rows := list(islice(extracted, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    partitioned_df = repartition_by_keys(cohorts_df, "host", "cohort")
    sorted_df = partitioned_df.sortWithinPartitions(
        "host", "cohort", "id", "html", "url"
    )
    return sorted_df.mapInArrow(extract_partition, schema).toDF(id_col, url_col, "text")
