"""Queries that compare new products and their planned quantities with historical data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loomcast.diagnostics import causes, checks, peers
from loomcast.diagnostics.checks import (
    RAW_CATEGORIES,
    RAW_NUMBERS,
    CategoryProfile,
    NumericProfile,
)
from loomcast.features.cleaning import (
    clean_catalogue,
    clean_history,
    deduplicate_products,
    fit_fill_values,
)
from loomcast.features.panel import sales_totals
from loomcast.operators.ranges import MEASURES
from loomcast.plans import diagnosis
from loomcast.plans.feature_build import build_anchored_features
from loomcast.plans.locations import OutputPaths
from loomcast.plans.planning import plan_production
from loomcast.queries.folder import DataFolder
from loomcast.runtime import materialize, new_output_folder, run_concurrently


def numeric_feature_check(
    spark: SparkSession, data_dir: str, features: Sequence[str] = RAW_NUMBERS
) -> DataFrame:
    """Compare each new product's numeric features with the training distribution."""
    data = DataFolder(spark, data_dir)
    findings = NumericProfile.of(data.history, features).place(
        deduplicate_products(data.catalogue)
    )
    stat_columns = (
        f"train_{stat}" for stat in ("min", "q25", "median", "q75", "max", "mean")
    )
    return findings.select(
        "id", "feature", "feature_value", *stat_columns, "finding", "note"
    )


def categorical_feature_check(
    spark: SparkSession, data_dir: str, features: Sequence[str] = RAW_CATEGORIES
) -> DataFrame:
    """Check whether each new product's categories occur in the training data, with their frequency and mean sales."""
    data = DataFolder(spark, data_dir)
    fill_values = fit_fill_values(data.history)
    profile = CategoryProfile.of(clean_history(data.history, fill_values), features)
    return profile.place(clean_catalogue(data.catalogue, fill_values))


def default_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find numeric features of new products that are null, zero or the sentinel for an invalid image embedding."""
    return checks.default_values(
        checks.raw_numbers(deduplicate_products(DataFolder(spark, data_dir).catalogue))
    )


def feature_levels(
    spark: SparkSession,
    data_dir: str,
    numeric: Sequence[str] = RAW_NUMBERS,
    categorical: Sequence[str] = ("family",),
) -> DataFrame:
    """Grade each new product's key features from very low to very high relative to the training data."""
    data = DataFolder(spark, data_dir)
    history = data.history
    new_products = deduplicate_products(data.catalogue)
    profiles = run_concurrently(
        spark,
        lambda: NumericProfile.of(history, numeric),
        lambda: CategoryProfile.of(history, categorical),
    )
    return checks.feature_levels(*(profile.place(new_products) for profile in profiles))


def price_store_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each planned quantity with the total sales of historical products of similar price and store count."""
    data = DataFolder(spark, data_dir)
    planned_products = deduplicate_products(data.catalogue).join(data.plan, "id")
    return peers.price_store_peers(
        planned_products, sales_totals(data.history, "id", *MEASURES)
    )


def cluster_peer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each planned quantity with the total sales of historical products in the same style cluster."""
    data = DataFolder(spark, data_dir)
    planned_products = data.styles.of_catalogue(data.catalogue).join(data.plan, "id")
    return peers.cluster_peers(
        planned_products, data.styles.sales_totals(data.history, "id")
    )


def top_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new product's ten best-selling historical peers, matched on style, price and store count."""
    data = DataFolder(spark, data_dir)
    totals = data.styles.sales_totals(data.history, "id", *MEASURES)
    return peers.top_peers(data.styles.of_catalogue(data.catalogue), totals)


def peer_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between each product's planned quantity and the sales of its ten best-selling peers."""
    return peers.peer_gap(DataFolder(spark, data_dir).plan, top_peers(spark, data_dir))


def low_forecast_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommended actions and review order for every product planned at 0 or 1 units."""
    data = DataFolder(spark, data_dir)
    history = data.history

    def fit_category_profile() -> tuple[DataFrame, CategoryProfile]:
        fill_values = fit_fill_values(history)
        return fill_values, CategoryProfile.of(clean_history(history, fill_values))

    low_forecasts, numeric_profile, (fill_values, category_profile) = run_concurrently(
        spark,
        lambda: materialize(
            deduplicate_products(
                data.catalogue.join(causes.low_products(data.plan), "id")
            )
        ),
        lambda: NumericProfile.of(history),
        fit_category_profile,
    )
    findings = numeric_profile.place(low_forecasts), category_profile.place(
        clean_catalogue(low_forecasts, fill_values)
    )
    return causes.advice(
        low_forecasts.select("id", "production"),
        *findings,
        checks.default_values(checks.raw_numbers(low_forecasts)),
    )


def _write_plan_and_features(data: DataFolder) -> OutputPaths:
    """Write the production plan and the history and catalogue features, using the folder's scores and style anchors."""
    spark = data.spark
    output_dir = new_output_folder(data.spark, "diagnosis")
    raw_paths = data.history_location, data.catalogue_location
    run_concurrently(
        spark,
        lambda: build_anchored_features(
            spark, *raw_paths, data.anchors_location, output_dir
        ),
        lambda: plan_production(
            spark, data.scores_location, data.catalogue_location, output_dir
        ),
    )
    return OutputPaths(output_dir)


def diagnose_low_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the features that deviate from the history for every product planned at 0 or 1 units."""
    paths = _write_plan_and_features(DataFolder(spark, data_dir))
    input_paths = (
        paths.production_plan,
        paths.processed_history,
        paths.processed_catalogue,
    )
    return diagnosis.diagnose_low_forecasts(
        spark, *input_paths, paths.diagnosis, first=None, dates=False
    )


def explain_low_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain every planned quantity of 0 or 1 units using weekly scores, feature levels and best-selling peers."""
    data = DataFolder(spark, data_dir)
    paths = _write_plan_and_features(data)
    input_paths = (
        paths.production_plan,
        paths.processed_history,
        paths.processed_catalogue,
    )
    return diagnosis.explain_low_forecasts(
        spark, data.scores_location, *input_paths, paths.explanation, first=None
    )
