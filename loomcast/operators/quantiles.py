"""Exact, linearly interpolated quantiles for groups of any size.

Spark's `percentile` holds all distinct values of a group in the memory of one task. This module first counts values
in narrow buckets. Cumulative counts identify the few buckets that contain a target rank, and only those are sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomcast.operators.frames import unpivot_features
from loomcast.operators.skew import HOT_GROUP_ROWS, find_hot_keys, apply_with_skew_split

# Buckets are about 0.1% wide. Values up to a billion need about 20,000 buckets, and all doubles 1.5 million.
BUCKETS_PER_LOG_UNIT = 1024

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def value_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str | None = None
) -> DataFrame:
    """Return each group's distinct values, including null, with their `frequency`."""
    frequency = F.count("*") if weight_col is None else F.sum(weight_col)
    return df.groupBy(*keys, value_col).agg(frequency.alias("frequency"))


def feature_value_counts(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return `feature`, `feature_value` and `frequency` for several numeric columns in a single scan."""
    return value_counts(unpivot_features(df, features), ["feature"], "feature_value")


def weighted_mean(value_col: str) -> Column:
    """Return an aggregate expression for the mean of the non-null values, weighted by `frequency`."""
    return F.sum(F.col(value_col) * F.col("frequency")) / F.sum(
        F.when(F.col(value_col).isNotNull(), F.col("frequency"))
    )


def quantiles_from_counts(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with non-null values, and one column per named quantile. Best for a few large groups.

    `counts_df` is the output of `value_counts`. Keys must not be null.
    """
    keys = list(keys)
    value = F.col(value_col).cast("double")
    bucket = F.coalesce(
        F.floor(F.signum(value) * F.log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT),
        F.lit(0),
    )
    bucketed_df = counts_df.filter(value.isNotNull()).select(
        *keys, bucket.alias("_band"), value.alias("_value"), "frequency"
    )

    def quantile_rank(fraction: Column | float, group_size: Column) -> Column:
        return (group_size - 1) * fraction

    group_window = Window.partitionBy(*keys)
    buckets_df = bucketed_df.groupBy(*keys, "_band").agg(
        F.sum("frequency").alias("_in_band")
    )
    buckets_df = buckets_df.withColumns(
        {
            "_size": F.sum("_in_band").over(group_window),
            "_before": F.sum("_in_band").over(group_window.orderBy("_band"))
            - F.col("_in_band"),
        }
    )

    def overlaps_quantile(fraction: Column) -> Column:
        rank = quantile_rank(fraction, F.col("_size"))
        return (F.ceil(rank) >= F.col("_before")) & (
            F.floor(rank) < F.col("_before") + F.col("_in_band")
        )

    target_buckets_df = buckets_df.filter(
        F.exists(
            F.lit([float(fraction) for fraction in quantiles.values()]),
            overlaps_quantile,
        )
    )
    running_count = F.sum("frequency").over(
        Window.partitionBy(*keys, "_band").orderBy("_value")
    )
    ranked_df = bucketed_df.join(target_buckets_df, [*keys, "_band"]).withColumn(
        "_through", F.col("_before") + running_count
    )

    def interpolate(fraction: float) -> Column:
        rank = quantile_rank(fraction, F.col("_size"))
        lower = F.min(F.when(F.col("_through") > F.floor(rank), F.col("_value")))
        upper = F.min(F.when(F.col("_through") > F.ceil(rank), F.col("_value")))
        return lower + (upper - lower) * (quantile_rank(fraction, F.max("_size")) % 1)

    return ranked_df.groupBy(*keys).agg(
        *(interpolate(fraction).alias(name) for name, fraction in quantiles.items())
    )


def column_quantiles(
    df: DataFrame, column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the named quantiles of a column as a single row, or no rows if it has no non-null values."""
    counts_df = feature_value_counts(df, [column])
    return quantiles_from_counts(
        counts_df, ["feature"], "feature_value", quantiles
    ).drop("feature")


def grouped_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    weight_col: str | None = None,
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Compute the exact median of each group. Best for skewed data with many small groups and a few very large ones."""

    def median_in_memory(regular_df: DataFrame) -> DataFrame:
        return regular_df.groupBy(*keys).agg(
            F.percentile(value_col, 0.5, F.col(weight_col) if weight_col else 1).alias(
                output_col
            )
        )

    def median_from_buckets(hot_df: DataFrame) -> DataFrame:
        return quantiles_from_counts(
            value_counts(hot_df, keys, value_col, weight_col),
            keys,
            value_col,
            {output_col: 0.5},
        )

    return apply_with_skew_split(
        df.filter(F.col(value_col).isNotNull()),
        find_hot_keys(df, keys, hot_rows),
        median_in_memory,
        median_from_buckets,
    )
