"""Audits of the search network's report files: file integrity and duplicate campaign loads."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    max_by,
    replace,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from adtally.functions.money import MONEY_TOTAL_TYPE, total
from adtally.functions.parsing import parse_number
from adtally.operators.verdicts import OK
from adtally.plans.search import uncorrected_search_rows
from adtally.sources.feeds import Feeds
from adtally.sources.search_reports import (
    CAMPAIGN_LAYOUT,
    CONVERSION_LAYOUT,
    is_data_line,
    is_totals_line,
    judge_lines,
    parse_report_paths,
)

# Maps each field summed in a totals line to the file layout that contains it.
TOTALLED_FIELDS = {
    "impressions": CAMPAIGN_LAYOUT,
    "clicks": CAMPAIGN_LAYOUT,
    "cost_micros": CAMPAIGN_LAYOUT,
    "conversions": CONVERSION_LAYOUT,
}


def validate_report_files(lines_df: DataFrame) -> DataFrame:
    """Return each report file's line counts, totals status and whether its companion file exists.

    A file is `truncated` unless it ends in a totals line, and a `mismatch` unless that line
    equals the sums of its parseable data lines.
    """
    validated_df = judge_lines(parse_report_paths(lines_df)).withColumns(
        {
            "is_data": is_data_line(),
            "is_totals": is_totals_line(),
            "is_ok": col("verdict") == OK,
        }
    )
    totals_checks = []
    for field_name, layout in TOTALLED_FIELDS.items():
        parsed_value = parse_number(
            layout.text(field_name), layout.fields[field_name]
        ).cast("decimal(28,2)")
        validated_df = validated_df.withColumn(
            field_name, when(layout.applies() & layout.fits(), parsed_value)
        )
        computed_total = total(when(expr("is_data AND is_ok"), col(field_name)))
        totals_checks.append(
            ~layout.applies() | max_by(field_name, "line_no").eqNullSafe(computed_total)
        )
    status = (
        when(~max_by("is_totals", "line_no"), "truncated")
        .when(reduce(and_, totals_checks), "ok")
        .otherwise("mismatch")
    )
    files_df = validated_df.groupBy("path", "kind").agg(
        count_if("is_data").alias("data_lines"),
        count_if(expr("is_data AND NOT is_ok")).alias("bad_lines"),
        status.alias("status"),
    )
    companion_window = Window.partitionBy(replace("path", lit("_fix_"), lit("_")))
    return files_df.withColumn("has_companion", count("*").over(companion_window) > 1)


def find_duplicate_loads(search_df: DataFrame) -> DataFrame:
    """Find campaign days with multiple loaded rows and the cost a plain sum would overcount."""
    variants_df = (
        search_df.filter(isnotnull("campaign_id"))
        .groupBy(
            "stats_day",
            "account_id",
            "campaign_id",
            "mcc",
            "impressions",
            "clicks",
            "cost",
        )
        .agg(
            count("*").alias("copies"), total("cost", MONEY_TOTAL_TYPE).alias("loaded")
        )
    )
    metrics = struct("impressions", "clicks", "cost")
    loaded_cost = total("loaded", MONEY_TOTAL_TYPE)
    return (
        variants_df.groupBy("stats_day", "account_id", "campaign_id")
        .agg(
            F.sum("copies").alias("copies"),
            sort_array(collect_set("mcc")).alias("managers"),
            loaded_cost.alias("loaded_cost"),
            (loaded_cost - zeroifnull(F.max("cost")))
            .cast(MONEY_TOTAL_TYPE)
            .alias("excess_cost"),
            (F.min(metrics) == F.max(metrics)).alias("consistent"),
        )
        .filter("copies > 1")
    )


def search_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the validation status of each search report file."""
    return validate_report_files(Feeds(spark, data_dir)["search_report_lines"])


def search_double_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report search campaigns loaded more than once for the same day."""
    return find_duplicate_loads(uncorrected_search_rows(Feeds(spark, data_dir)))
