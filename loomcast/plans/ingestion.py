"""Ingestion jobs that load raw input files and weekly reports into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomcast.features.panel import PRODUCT_WEEK_KEY
from loomcast.forecast.reported import (
    VALUE_COLUMNS,
    STORED_WEEK_KEY,
    get_latest_reports,
    recency_key,
    get_rejected_reports,
    get_valid_reports,
)
from loomcast.runtime import materialize, report, run_concurrently
from loomcast.sources import delivered, files, schemas
from loomcast.sources.keyed import KeyedTable
from loomcast.sources.outputs import insert_new_rows
from loomcast.sources.tables import read_feed, read_history

LINE_KEY = ["file_name", "line_no"]


def ingest_history(lines_df: DataFrame, output: str) -> DataFrame:
    """Parse history file lines by field position and load them. See `load_lines`."""
    return load_lines(delivered.parse_by_position(lines_df, schemas.HISTORY), output)


def ingest_catalogue(lines_df: DataFrame, output: str) -> DataFrame:
    """Parse catalogue file lines using each file's header and load them. See `load_lines`."""
    return load_lines(delivered.parse_by_header(lines_df, schemas.CATALOGUE), output)


def load_lines(parsed_df: DataFrame, output: str) -> DataFrame:
    """Insert valid lines into `rows` and invalid lines into `quarantine`; return each line's status and values.

    Lines are keyed by file name and line number, so the load is idempotent: a rerun inserts only missing lines.
    """
    parsed_df = materialize(
        parsed_df.withColumn(
            "raw_line",
            F.when(F.col("status") != delivered.STATUS_OK, F.col("raw_line")),
        )
    )
    is_valid = F.col("status") == delivered.STATUS_OK
    valid_df = parsed_df.filter(is_valid).drop("line_id", "raw_line", "status")
    invalid_df = parsed_df.filter(~is_valid).select(*LINE_KEY, "raw_line", "status")
    run_concurrently(
        parsed_df.sparkSession,
        lambda: insert_new_rows(valid_df, files.join(output, "rows"), LINE_KEY),
        lambda: insert_new_rows(invalid_df, files.join(output, "quarantine"), LINE_KEY),
        lambda: report(
            "Delivered lines", dict(parsed_df.groupBy("status").count().collect())
        ),
    )
    return parsed_df.drop(*LINE_KEY, "raw_line")


def upsert_weekly_reports(
    spark: SparkSession, history: str, feed: str, output: str
) -> DataFrame:
    """Upsert the report feed into `weekly_figures` and return the full table.

    The table is initialized from history on the first run. The latest report for each product-week replaces all
    existing rows for that key or is inserted, unless the stored report is at least as recent. Only these changes
    are written. Invalid reports go to `quarantine` with the rejection reason.
    """
    table = KeyedTable(spark, files.join(output, "weekly_figures"), STORED_WEEK_KEY)
    reports_df = read_feed(spark, feed)

    def merge_reports() -> None:
        if not table.exists():
            default_columns = {
                "report_id": F.lit(None).cast("bigint"),
                "reported_at": F.lit(None).cast("timestamp"),
                "outcome": F.lit("kept"),
            }
            table.replace(
                read_history(spark, history)
                .select(*PRODUCT_WEEK_KEY, *VALUE_COLUMNS)
                .withColumns(default_columns)
            )
        latest_df = materialize(get_latest_reports(get_valid_reports(reports_df)))
        existing_df = table.read_matching(latest_df.select(*PRODUCT_WEEK_KEY))
        joined_df = latest_df.join(
            existing_df.groupBy(*PRODUCT_WEEK_KEY).agg(
                F.max(recency_key()).alias("stored")
            ),
            PRODUCT_WEEK_KEY,
            "left",
        )
        is_new = F.col("stored").isNull()
        changes_df = joined_df.filter(is_new | (recency_key() > F.col("stored")))
        table.upsert(
            changes_df.withColumn(
                "outcome", F.when(is_new, "inserted").otherwise("updated")
            ).drop("stored")
        )

    rejected_df = get_rejected_reports(reports_df).distinct()
    run_concurrently(
        spark,
        merge_reports,
        lambda: insert_new_rows(
            rejected_df, files.join(output, "quarantine"), ["report_id"]
        ),
    )
    return table.read().drop("reported_at")
