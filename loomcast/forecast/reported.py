"""Validation and deduplication of weekly sales reports, which may be late, duplicated, corrected or malformed."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomcast.features.panel import PRODUCT_WEEK_KEY
from loomcast.functions.calendar import is_iso_week
from loomcast.functions.labels import first_matching_label
from loomcast.sources import schemas

VALUE_COLUMNS = ["family", "weekly_sales", "weekly_demand"]
REPORT_COLUMNS = [*VALUE_COLUMNS, "report_id", "reported_at"]

# Primary key of the persisted weekly records.
STORED_WEEK_KEY = ["id_season", "iso_year", "num_week_iso", "id"]


def _has_null() -> Column:
    return reduce(or_, (F.col(name).isNull() for name in schemas.FEED.names))


def get_valid_reports(feed: DataFrame) -> DataFrame:
    return feed.filter(~_has_null() & is_iso_week("num_week_iso"))


def get_rejected_reports(feed: DataFrame) -> DataFrame:
    """Return the invalid reports, each with its rejection `reason`."""
    reason = first_matching_label(
        {"missing_value": _has_null(), "bad_week": ~is_iso_week("num_week_iso")}
    )
    return feed.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def recency_key() -> Column:
    """Return the ordering key for deduplicating a week's reports: `reported_at`, with `report_id` as tiebreaker."""
    return F.struct("reported_at", "report_id")


def get_latest_reports(valid_reports: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return the latest valid report for each product, season and week, along with any `extra_aggs`."""
    latest = F.max_by(F.struct(*REPORT_COLUMNS), recency_key()).alias("winner")
    grouped = valid_reports.groupBy(*PRODUCT_WEEK_KEY).agg(
        latest, *(expr.alias(name) for name, expr in extra_aggs.items())
    )
    return grouped.select(*PRODUCT_WEEK_KEY, "winner.*", *extra_aggs)
