"""Coverage and accuracy metrics comparing the weekly forecast with the catalogue and reported sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomcast.features.cleaning import deduplicate_products
from loomcast.features.panel import AGE_COL, PRODUCT_SEASON_KEY
from loomcast.forecast.reported import get_latest_reports, get_valid_reports
from loomcast.forecast.weekly import RAW_PREDICTION_COL
from loomcast.functions.calendar import planned_weeks
from loomcast.functions.labels import first_matching_label
from loomcast.functions.numbers import units_sold
from loomcast.settings import MAX_WEEKS


def compute_forecast_coverage(
    weekly: DataFrame,
    scored_ids: DataFrame,
    catalogue: DataFrame,
    max_weeks: int = MAX_WEEKS,
) -> DataFrame:
    """Report whether the forecast covers exactly the planned weeks for each id in `catalogue` or `scored_ids`."""
    planned = deduplicate_products(catalogue).select(
        "id", planned_weeks(max_weeks).alias("expected_weeks")
    )
    expected = planned.join(scored_ids.select("id").distinct(), "id", "full").fillna(
        {"expected_weeks": 0}
    )
    scored = weekly.groupBy("id").agg(
        F.count("*").cast("int").alias("scored_weeks"),
        F.collect_set(
            F.when(F.col(AGE_COL).between(1, max_weeks), F.col(AGE_COL))
        ).alias("weeks"),
    )
    num_covered_weeks = F.array_size(
        F.filter("weeks", lambda week: week <= F.col("expected_weeks"))
    )
    counts = (
        expected.join(scored, "id", "left")
        .withColumn("as_planned", num_covered_weeks)
        .fillna(0)
    )
    missing, extra = (
        F.col(name) - F.col("as_planned") for name in ("expected_weeks", "scored_weeks")
    )
    status = first_matching_label(
        {
            "not_in_catalogue": F.col("expected_weeks") == 0,
            "not_scored": F.col("scored_weeks") == 0,
            "mismatch": missing + extra > 0,
        },
        otherwise="complete",
    )
    return counts.withColumns(
        {"missing_weeks": missing, "extra_weeks": extra, "status": status}
    ).drop("weeks", "as_planned")


def compute_error_by_family(
    weekly: DataFrame, catalogue: DataFrame, feed: DataFrame
) -> DataFrame:
    """Compute the MSE and mean error of the raw forecast per family.

    Each product's n-th forecast week is matched to its n-th reported week.
    """
    families = deduplicate_products(catalogue).select(*PRODUCT_SEASON_KEY, "family")
    week_number = F.row_number().over(
        Window.partitionBy(*PRODUCT_SEASON_KEY).orderBy("iso_year", "num_week_iso")
    )
    actuals = get_latest_reports(get_valid_reports(feed)).select(
        *PRODUCT_SEASON_KEY, week_number.alias(AGE_COL), units_sold().alias("units")
    )
    error = F.col(RAW_PREDICTION_COL) - F.col("units")
    joined = actuals.join(families, PRODUCT_SEASON_KEY).join(weekly, ["id", AGE_COL])
    return joined.groupBy("family").agg(
        F.count("*").alias("pairs"),
        F.avg(error * error).alias("mse"),
        F.avg(error).alias("mean_error"),
    )
