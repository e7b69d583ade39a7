"""Weekly forecasts per product. After deduplication, a product has at most one row per week of the horizon."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomcast.features.panel import AGE_COL
from loomcast.functions.numbers import array_mean
from loomcast.settings import SAFETY_FACTOR

RAW_PREDICTION_COL = "predicted_weekly_sales_raw"
ADJUSTED_PREDICTION_COL = "predicted_weekly_sales"

# Weekly forecasts below this many units are considered negligible.
LOW_SALES_THRESHOLD = 0.1
MAX_NEGATIVE_WEEKS_LISTED = 5


def ensemble_columns(safety_factor: float = SAFETY_FACTOR) -> dict[str, Column]:
    """Return the mean of `member_scores` with and without the safety factor. Both are null if no member has a score."""
    raw_prediction = array_mean("member_scores")
    return {
        RAW_PREDICTION_COL: raw_prediction,
        ADJUSTED_PREDICTION_COL: raw_prediction * safety_factor,
    }


def weekly_forecast(
    scores: DataFrame, safety_factor: float = SAFETY_FACTOR
) -> DataFrame:
    """Return the ensemble forecast for each product and week scored by any model, deduplicated on that key."""
    deduplicated = scores.groupBy("id", AGE_COL).agg(
        F.max(F.array_size(F.array_compact("member_scores"))).alias("models"),
        F.max(array_mean("member_scores")).alias(RAW_PREDICTION_COL),
    )
    return deduplicated.filter(F.col(RAW_PREDICTION_COL).isNotNull()).withColumn(
        ADJUSTED_PREDICTION_COL, F.col(RAW_PREDICTION_COL) * safety_factor
    )


def with_running_total(weekly: DataFrame) -> DataFrame:
    return weekly.withColumn(
        "cumulative_sales",
        F.sum(ADJUSTED_PREDICTION_COL).over(Window.partitionBy("id").orderBy(AGE_COL)),
    )


def summarize_weekly_forecast(weekly: DataFrame) -> DataFrame:
    """Summarize each product's forecast: totals, range, and weeks with negative or negligible predictions."""
    units = F.col(ADJUSTED_PREDICTION_COL)
    negative_weeks = F.sort_array(F.collect_list(F.when(units < 0, F.col(AGE_COL))))
    count_conditions = {
        "weeks_positive": units > 0,
        "weeks_negative": units < 0,
        "weeks_zero": units == 0,
        "weeks_very_small": units < LOW_SALES_THRESHOLD,
    }
    return weekly.groupBy("id").agg(
        F.count("*").cast("int").alias("num_weeks"),
        F.sum(RAW_PREDICTION_COL).alias("total_raw"),
        F.sum(units).alias("total_adjusted"),
        F.avg(units).alias("avg_week"),
        F.min(units).alias("min_week"),
        F.max(units).alias("max_week"),
        *(
            F.count_if(condition).cast("int").alias(name)
            for name, condition in count_conditions.items()
        ),
        F.slice(negative_weeks, 1, MAX_NEGATIVE_WEEKS_LISTED).alias(
            "first_negative_weeks"
        ),
    )
