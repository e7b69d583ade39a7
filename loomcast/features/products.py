"""Product-level attributes and sales aggregates for historical products."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomcast.features.panel import (
    compute_totals_with_age,
    launch_velocity,
    mean_sales,
    roll_up_with_launch,
    sales_totals,
)
from loomcast.functions.calendar import week_order
from loomcast.functions.numbers import round_for_comparison, units_sold
from loomcast.operators.frames import join_lookup
from loomcast.operators.quantiles import column_quantiles, grouped_median, value_counts
from loomcast.runtime import materialize

MASTER_ATTRIBUTES = (
    "family",
    "fabric",
    "length_type",
    "print_type",
    "color_name",
    "price",
    "num_stores",
    "num_sizes",
    "life_cycle_length",
)

PERFORMER_QUANTILES = {"q20": 0.2, "q80": 0.8}


@dataclass(frozen=True)
class OverallSales:
    """Global sales statistics, used as fallbacks when a product, cluster or family has no history."""

    mean: float | None
    median: float | None
    velocity: float | None


def build_product_master(
    history: DataFrame, attributes: Sequence[str] = MASTER_ATTRIBUTES
) -> DataFrame:
    """Return each attribute's earliest non-null value per product. Ties within a week go to the smallest value."""
    earliest_values = (
        F.min(F.when(F.col(name).isNotNull(), F.struct("week_order", name)))[
            name
        ].alias(name)
        for name in attributes
    )
    return (
        history.withColumn("week_order", week_order())
        .groupBy("id")
        .agg(
            F.count("*").alias("row_count"),
            F.array_size(F.collect_set("id_season")).alias("seasons"),
            F.min("id_season").alias("first_season"),
            *earliest_values,
        )
    )


def compute_product_totals(history: DataFrame) -> DataFrame:
    return sales_totals(history, "id").select("id", F.col("sales").alias("total_sales"))


def with_average_sales(df: DataFrame, history: DataFrame) -> DataFrame:
    """Add `avg_sales_id`: the product's mean historical weekly sales, or 0 if it has no sales history."""
    averages = history.groupBy("id").agg(F.avg(units_sold()).alias("avg_sales_id"))
    return join_lookup(df, averages, "id", {"avg_sales_id": 0.0})


def compute_launch_totals(history: DataFrame) -> DataFrame:
    """Aggregate sales per product, both overall and for the first weeks of each of its seasons."""
    return roll_up_with_launch(compute_totals_with_age(history), "id")


def select_sales_values(history: DataFrame) -> DataFrame:
    """Select `id` and `units` from every history row as input for median calculations."""
    return history.select("id", units_sold().alias("units"))


def compute_sales_frequencies(history: DataFrame) -> DataFrame:
    """Compute and materialize the `frequency` of each weekly `units` value per product."""
    return materialize(value_counts(select_sales_values(history), ["id"], "units"))


def product_sales(launch_totals: DataFrame, sales_values: DataFrame) -> DataFrame:
    """Compute total, mean and median sales and launch velocity per product.

    The inputs come from `compute_launch_totals` and `select_sales_values`.
    """
    return launch_totals.join(
        grouped_median(sales_values, ["id"], "units", "median_sales"), "id"
    ).select(
        "id",
        "row_count",
        F.col("sales").alias("total_sales"),
        (F.col("sales") / F.col("row_count")).alias("mean_sales"),
        "median_sales",
        (F.col("early_sales") / F.col("early_rows")).alias("velocity_1_3"),
    )


def compute_sales_summaries(history: DataFrame) -> tuple[DataFrame, OverallSales]:
    """Return the materialized per-product launch totals and the global sales statistics."""
    totals = materialize(compute_launch_totals(history))
    median = column_quantiles(
        select_sales_values(history), "units", {"median": 0.5}
    ).scalar()
    means = totals.agg(mean_sales().alias("mean"), launch_velocity().alias("velocity"))
    return totals, OverallSales(*means.select("mean", median, "velocity").first())


def flag_top_and_bottom_sellers(totals: DataFrame) -> DataFrame:
    """Flag products in the top and bottom sales quintiles, including all ties at a threshold.

    Expects the materialized output of `compute_product_totals`.
    """
    thresholds = column_quantiles(
        totals, "total_sales", PERFORMER_QUANTILES
    ).first() or dict.fromkeys(PERFORMER_QUANTILES)
    total = round_for_comparison("total_sales")
    return totals.withColumns(
        {name: F.lit(thresholds[name]).cast("double") for name in PERFORMER_QUANTILES}
    ).withColumns(
        {
            "is_top": total >= round_for_comparison("q80"),
            "is_bottom": total <= round_for_comparison("q20"),
        }
    )
