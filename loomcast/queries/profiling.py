"""Data profiling queries for the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomcast.diagnostics import history as overviews
from loomcast.diagnostics import profiles
from loomcast.diagnostics.checks import RAW_NUMBERS
from loomcast.features.products import compute_product_totals
from loomcast.functions.numbers import units_sold
from loomcast.operators.frames import unpivot_features
from loomcast.plans import exploration
from loomcast.queries.folder import DataFolder
from loomcast.runtime import new_output_folder


def explore_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary and box plot statistics for store count and the other numeric features of the raw history."""
    history_path = DataFolder(spark, data_dir).history_location
    return exploration.explore_history(
        spark, history_path, new_output_folder(spark, "exploration")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls and distinct values in every column of the raw history and catalogue."""
    data = DataFolder(spark, data_dir)
    history_profile, catalogue_profile = (
        profiles.column_profile(df).select(F.lit(table_name).alias("table_name"), "*")
        for table_name, df in (
            ("weekly_history", data.history),
            ("new_products", data.catalogue),
        )
    )
    return history_profile.union(catalogue_profile)


def category_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each category in the history and catalogue, flagging modes and unseen values."""
    data = DataFolder(spark, data_dir)
    return overviews.profile_categories(data.history, data.catalogue)


def season_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sanity-check counts and fallback averages for the history, per season and overall."""
    return overviews.summarize_seasons(DataFolder(spark, data_dir).history)


def store_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count history rows in 50 equal-width bins of store count."""
    return profiles.histogram(DataFolder(spark, data_dir).history, "num_stores")


def sales_by_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate history row counts and sales by the store bins and size bins used by the models."""
    return overviews.sales_by_bin(DataFolder(spark, data_dir).history)


def sales_by_store_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sales at each exact store count with the sales of its bin."""
    return overviews.compare_sales_by_value_and_bin(DataFolder(spark, data_dir).history)


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quantiles used by diagnostics and performer thresholds, for very large histories."""
    history = DataFolder(spark, data_dir).history
    row_level_features = [*RAW_NUMBERS, "weekly_sales"]
    unpivoted = unpivot_features(
        history.withColumn("weekly_sales", units_sold()), row_level_features
    )
    totals = compute_product_totals(history).select(
        F.lit("product_total"), "total_sales"
    )
    return profiles.estimated_quantiles(
        unpivoted.union(totals), [*row_level_features, "product_total"]
    )


def popularity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of products sold by each family, per season and overall."""
    return overviews.estimate_popularity(DataFolder(spark, data_dir).history)
