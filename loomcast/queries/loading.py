"""Batch and streaming ingestion queries for input files and reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomcast.plans import ingestion
from loomcast.queries.folder import DataFolder
from loomcast.runtime import new_output_folder
from loomcast.sources import schemas
from loomcast.streaming import products, reports
from loomcast.streaming.flow import backfill


def ingest_history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw history files and return each line's status, with typed values for valid lines."""
    lines_df = DataFolder(spark, data_dir).lines("history_lines")
    return ingestion.ingest_history(lines_df, new_output_folder(spark, "history"))


def ingest_catalogue_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw catalogue files and return each line's status, with typed values for valid lines."""
    lines_df = DataFolder(spark, data_dir).lines("catalogue_lines")
    return ingestion.ingest_catalogue(lines_df, new_output_folder(spark, "catalogue"))


def upsert_weekly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected weeks from the feed into the historical weekly figures and return the result."""
    data = DataFolder(spark, data_dir)
    output_dir = new_output_folder(spark, "figures")
    return ingestion.upsert_weekly_reports(
        spark, data.history_location, data.feed_location, output_dir
    )


def stream_latest_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full feed and return the latest report for each product and week."""
    stream_job = partial(
        reports.track_latest_weeks, output=new_output_folder(spark, "stream")
    )
    return backfill(
        spark, DataFolder(spark, data_dir).feed_location, schemas.FEED, stream_job
    )


def stream_family_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full feed and return totals and mean weekly sales for each family and season."""
    stream_job = partial(
        reports.track_family_demand, output=new_output_folder(spark, "stream")
    )
    totals_df = backfill(
        spark, DataFolder(spark, data_dir).feed_location, schemas.FEED, stream_job
    )
    return totals_df.withColumns(
        {name: F.col(name).cast("double") for name in ("total_sales", "total_demand")}
    )


def stream_launch_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full feed and return each product's launch velocity and latest sales lags."""
    stream_job = partial(
        reports.track_launch_velocity, output=new_output_folder(spark, "stream")
    )
    return backfill(
        spark, DataFolder(spark, data_dir).feed_location, schemas.FEED, stream_job
    )


def stream_new_product_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full catalogue and return each product's style cluster and its historical launch velocity."""
    data = DataFolder(spark, data_dir)
    output_dir = new_output_folder(spark, "stream")
    lookups = products.StyleLookups.of(data.history, data.styles)
    stream_job = partial(
        products.track_product_styles, lookups=lookups, output=output_dir
    )
    return backfill(spark, data.catalogue_location, schemas.CATALOGUE, stream_job)


def stream_production_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all weekly scores and return the production quantity for each scored product."""
    stream_job = partial(
        products.track_production_plan, output=new_output_folder(spark, "stream")
    )
    return backfill(
        spark, DataFolder(spark, data_dir).scores_location, schemas.SCORES, stream_job
    )
