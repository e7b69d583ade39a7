"""Production planning queries based on precomputed weekly scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomcast.diagnostics.profiles import histogram
from loomcast.forecast import accuracy, production, weekly
from loomcast.functions.numbers import round_for_comparison
from loomcast.plans import planning as planning_jobs
from loomcast.plans.locations import OutputPaths
from loomcast.plans.planning import plan_production, report_on_plan
from loomcast.queries.folder import DataFolder
from loomcast.runtime import materialize, new_output_folder
from loomcast.sources.outputs import write_table


def weekly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ensemble mean per product and week, with safety margin and running total; save it for diagnostics."""
    forecast_df = weekly.with_running_total(
        weekly.weekly_forecast(DataFolder(spark, data_dir).scores)
    )
    return write_table(
        forecast_df, OutputPaths(new_output_folder(spark, "plan")).weekly_forecast
    )


def weekly_forecast_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each product's weekly forecast: totals, range, and negative or near-zero weeks."""
    return weekly.summarize_weekly_forecast(
        weekly.weekly_forecast(DataFolder(spark, data_dir).scores)
    )


def non_positive_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly forecast statistics for catalogue products whose total is 0 or less before rounding."""
    non_positive_df = weekly_forecast_pattern(spark, data_dir).filter(
        round_for_comparison("total_adjusted") <= 0
    )
    in_catalogue_df = non_positive_df.join(
        production.get_catalogue_ids(DataFolder(spark, data_dir).catalogue), "id"
    )
    is_raised_to_one = (F.col("weeks_positive") > 0).alias("raised_to_one")
    return in_catalogue_df.select(
        "id", "total_adjusted", "avg_week", "min_week", "max_week", is_raised_to_one
    )


def production_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, validate and export an integer production quantity for every catalogue product."""
    data = DataFolder(spark, data_dir)
    return plan_production(
        spark,
        data.scores_location,
        data.catalogue_location,
        new_output_folder(spark, "plan"),
    )


def production_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total production for each combination of safety factor and planning horizon."""
    data = DataFolder(spark, data_dir)
    return production.run_what_if_scenarios(
        weekly.weekly_forecast(data.scores), data.catalogue
    )


def rounding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products whose quantity rounds to zero and those raised to the one-unit minimum."""
    data = DataFolder(spark, data_dir)
    return production.audit_rounding(
        weekly.weekly_forecast(data.scores), data.catalogue
    )


def production_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest and ten smallest planned quantities."""
    return production.get_plan_extremes(DataFolder(spark, data_dir).plan)


def production_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products in each of 50 equal-width bins of planned quantity."""
    return histogram(materialize(DataFolder(spark, data_dir).plan), "production")


def apply_group_minimums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise planned quantities of 0 or 1 to the 10th percentile of historical sales in their cluster or family."""
    data = DataFolder(spark, data_dir)
    output_paths = OutputPaths(new_output_folder(spark, "plan"))
    plan_production(
        spark, data.scores_location, data.catalogue_location, output_paths.folder
    )
    input_paths = data.history_location, data.catalogue_location, data.anchors_location
    return planning_jobs.apply_group_minimums(
        spark, output_paths.production_plan, *input_paths, output_paths.folder
    )


def forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the scores against the catalogue, reporting missing or unexpected products and weeks."""
    data = DataFolder(spark, data_dir)
    return accuracy.compute_forecast_coverage(
        weekly.weekly_forecast(data.scores), data.scores, data.catalogue
    )


def forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-family error metrics for the weekly forecast against reported actual sales."""
    data = DataFolder(spark, data_dir)
    return accuracy.compute_error_by_family(
        weekly.weekly_forecast(data.scores), data.catalogue, data.feed
    )


def forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the training data and the production plan."""
    data = DataFolder(spark, data_dir)
    output_paths = OutputPaths(new_output_folder(spark, "report"))
    plan_production(
        spark, data.scores_location, data.catalogue_location, output_paths.folder
    )
    return report_on_plan(
        spark, output_paths.production_plan, data.history_location, output_paths.folder
    )
