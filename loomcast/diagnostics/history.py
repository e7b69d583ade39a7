"""Summary statistics of the raw history, for data quality checks and feature selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomcast.features.cleaning import deduplicate_products
from loomcast.features.panel import (
    AGE_COL,
    PRODUCT_SEASON_KEY,
    PRODUCT_WEEK_KEY,
    age_in_season,
    in_first_weeks,
    mean_sales,
)
from loomcast.functions.bins import MODEL_BINS, STORE_BINS, Bins
from loomcast.functions.calendar import peak_flags
from loomcast.functions.numbers import percentage, units_sold
from loomcast.operators.frames import create_small_df, unpivot_features
from loomcast.operators.quantiles import (
    quantiles_from_counts,
    value_counts,
    weighted_mean,
)
from loomcast.runtime import materialize
from loomcast.settings import LAUNCH_WEEKS, MISSING_CATEGORY

ALL_SEASONS = "all"

DOMAIN_FEATURES = (
    "family",
    "fabric",
    "length_type",
    "silhouette_type",
    "neck_lapel_type",
    "sleeve_length_type",
    "print_type",
    "color_name",
)

# Relative standard deviation for approximate distinct product counts.
APPROX_COUNT_RSD = 0.02


def _explode_season_with_total() -> Column:
    return F.explode(F.array(F.col("id_season").cast("string"), F.lit(ALL_SEASONS)))


def summarize_seasons(history: DataFrame) -> DataFrame:
    """Compute sanity-check counts and fallback averages per season and across all seasons."""
    weekly_totals = history.groupBy(*PRODUCT_WEEK_KEY).agg(
        F.count("*").alias("row_count"),
        F.sum(units_sold()).alias("sales"),
        F.count_if(F.col("weekly_sales") < 0).alias("negative_rows"),
        F.max(units_sold()).alias("max_sales"),
    )
    row_count = F.col("row_count")
    is_launch_week = in_first_weeks(LAUNCH_WEEKS)
    flags = peak_flags()
    additive_metrics = {
        "row_count": row_count,
        "sales": F.col("sales"),
        "negative_rows": F.col("negative_rows"),
        "week_23_rows": row_count * flags["is_week_23"],
        "black_friday_rows": row_count * flags["is_black_friday"],
        "early_rows": F.when(is_launch_week, row_count),
        "early_sales": F.when(is_launch_week, F.col("sales")),
    }
    sum_exprs = (F.sum(value).alias(name) for name, value in additive_metrics.items())
    product_totals = (
        weekly_totals.withColumn(AGE_COL, age_in_season())
        .groupBy(*PRODUCT_SEASON_KEY)
        .agg(*sum_exprs, F.max("max_sales").alias("max_sales"))
    )
    season_stats = (
        product_totals.withColumn("season", _explode_season_with_total())
        .groupBy("season")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count_distinct("id").alias("products"),
            *(
                F.sum(name).alias(name)
                for name in ("negative_rows", "week_23_rows", "black_friday_rows")
            ),
            mean_sales().alias("mean_sales"),
            F.max("max_sales").alias("max_sales"),
            (F.sum("early_sales") / F.sum("early_rows")).alias("velocity_1_3"),
        )
    )
    counts_by_season = value_counts(
        history.select("id_season", units_sold().alias("units")), ["id_season"], "units"
    )
    counts = value_counts(
        counts_by_season.withColumn("season", _explode_season_with_total()),
        ["season"],
        "units",
        "frequency",
    )
    *leading_cols, max_sales_col, velocity_col = season_stats.columns
    medians = quantiles_from_counts(counts, ["season"], "units", {"median_sales": 0.5})
    return season_stats.join(medians, "season").select(
        *leading_cols, "median_sales", max_sales_col, velocity_col
    )


def sales_by_bin(
    history: DataFrame, bin_specs: Sequence[Bins] = MODEL_BINS
) -> DataFrame:
    """Compute the row share and raw sales statistics per bin of each binned column, including empty bins."""
    keys = ["feature", "bin_no"]
    bin_number_cols = [bins.number().alias(bins.column) for bins in bin_specs]
    binned_df = history.unpivot("weekly_sales", bin_number_cols, *keys).dropna()
    counts = value_counts(binned_df, keys, "weekly_sales")
    counts_and_means = counts.groupBy(*keys).agg(
        F.sum("frequency").alias("row_count"),
        weighted_mean("weekly_sales").alias("mean_sales"),
    )
    bin_stats = counts_and_means.join(
        quantiles_from_counts(counts, keys, "weekly_sales", {"median_sales": 0.5}), keys
    )
    label_rows = (
        (bins.column, label, bin_no)
        for bins in bin_specs
        for bin_no, label in enumerate(bins.labels)
    )
    all_bins_df = create_small_df(
        history.sparkSession, label_rows, "feature string, bin_label string, bin_no int"
    )
    row_pct = percentage(
        "row_count", F.sum("row_count").over(Window.partitionBy("feature"))
    )
    return (
        all_bins_df.join(bin_stats, keys, "left")
        .fillna({"row_count": 0})
        .select(
            *all_bins_df.columns,
            "row_count",
            row_pct.alias("row_pct"),
            "mean_sales",
            "median_sales",
        )
    )


def compare_sales_by_value_and_bin(
    history: DataFrame, bins: Bins = STORE_BINS
) -> DataFrame:
    """Compare raw sales at each distinct value of a binned column with the mean of its bin, to spot outliers."""
    key = bins.column
    counts = materialize(value_counts(history, [key], "weekly_sales"))
    counts_and_means = counts.groupBy(key).agg(
        F.sum("frequency").alias("row_count"),
        weighted_mean("weekly_sales").alias("mean_sales"),
    )
    medians = quantiles_from_counts(
        counts.dropna(), [key], "weekly_sales", {"median_sales": 0.5}
    )
    product_counts = history.groupBy(key).agg(F.count_distinct("id").alias("products"))
    bin_means = counts.groupBy(bins.label().alias("bin_label")).agg(
        weighted_mean("weekly_sales").alias("bin_mean_sales")
    )
    row_pct = percentage("row_count", counts.agg(F.sum("frequency")).scalar()).alias(
        "row_pct"
    )
    value_stats = (
        counts_and_means.join(product_counts, key)
        .join(medians, key)
        .withColumn("bin_label", bins.label())
    )
    return value_stats.join(F.broadcast(bin_means), "bin_label", "left").select(
        key,
        "row_count",
        "products",
        row_pct,
        "mean_sales",
        "median_sales",
        "bin_label",
        "bin_mean_sales",
    )


def profile_categories(
    history: DataFrame, catalogue: DataFrame, features: Sequence[str] = DOMAIN_FEATURES
) -> DataFrame:
    """Count each category in history and catalogue, flagging each feature's mode and values unseen in history."""

    def unpivot_with_origin(df: DataFrame, is_past: bool) -> DataFrame:
        return unpivot_features(
            df, features, "string", keep=[F.lit(is_past).alias("is_past")]
        )

    combined_df = unpivot_with_origin(history, True).union(
        unpivot_with_origin(deduplicate_products(catalogue), False)
    )
    category_counts = materialize(
        combined_df.fillna({"feature_value": MISSING_CATEGORY})
        .groupBy("feature", "feature_value")
        .agg(
            F.count_if("is_past").alias("history_rows"),
            F.count_if(~F.col("is_past")).alias("new_count"),
        )
    )
    feature_stats = category_counts.groupBy("feature").agg(
        F.sum("history_rows").alias("all_rows"),
        F.min_by(
            "feature_value", F.struct(-F.col("history_rows"), "feature_value")
        ).alias("mode"),
    )
    return category_counts.join(F.broadcast(feature_stats), "feature").select(
        "feature",
        "feature_value",
        "history_rows",
        percentage("history_rows", "all_rows").alias("history_pct"),
        "new_count",
        (F.col("history_rows") == 0).alias("unseen"),
        (F.col("feature_value") == F.col("mode")).alias("is_mode"),
    )


def count_distinct_values(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count rows per distinct value of the given string columns, including null."""
    unpivoted_df = unpivot_features(df, features, "string")
    return unpivoted_df.groupBy("feature", "feature_value").agg(
        F.count("*").alias("row_count")
    )


def estimate_popularity(history: DataFrame) -> DataFrame:
    """Estimate distinct products per family, by season and overall. Uses HyperLogLog to avoid shuffling ids."""
    return (
        history.select("family", "id", _explode_season_with_total().alias("season"))
        .groupBy("family", "season")
        .agg(
            F.count("*").alias("row_count"),
            F.approx_count_distinct("id", APPROX_COUNT_RSD).alias("products_estimate"),
        )
    )
