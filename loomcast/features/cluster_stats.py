"""Sales statistics per style cluster.

Each `with_` function adds one statistic to sales totals that are pre-aggregated by cluster and calendar keys. This
bounds a cluster's window partition to a few hundred rows regardless of skew, and lets the functions be chained.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loomcast.features.panel import (
    AGE_COL,
    compute_totals_with_age,
    in_first_weeks,
    mean_sales,
    roll_up,
)
from loomcast.functions.calendar import season_type
from loomcast.operators.frames import join_lookup
from loomcast.runtime import broadcast_if_small, materialize
from loomcast.settings import LAUNCH_WEEKS, LONG_LAUNCH_WEEKS

CLUSTER_COL = "emb_cluster"

VELOCITY_WEEKS = {
    "velocity_1_3": LAUNCH_WEEKS,
    "cluster_velocity_1_6": LONG_LAUNCH_WEEKS,
}

CLUSTER_FEATURES = (
    *VELOCITY_WEEKS,
    "cluster_demand_last_season",
    "cluster_demand_slope",
    "cluster_popularity",
    "cluster_season_growth",
    "cluster_yoy_change",
    "cluster_peak_week",
)

# Fallback peak week for clusters with no history.
DEFAULT_PEAK_WEEK = 10


def _cluster_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(CLUSTER_COL, *keys)


def _relative_change(current_col: str, previous_col: str) -> Column:
    return F.when(
        F.col(previous_col) > 0,
        (F.col(current_col) - F.col(previous_col)) / F.col(previous_col),
    )


def aggregate_by_age(clustered_history: DataFrame, *keys: str) -> DataFrame:
    """Aggregate sales by cluster, `keys` and age. Age counts all of a product's weeks, regardless of cluster."""
    return roll_up(
        compute_totals_with_age(clustered_history, CLUSTER_COL),
        CLUSTER_COL,
        *keys,
        AGE_COL,
    )


def with_last_season(totals: DataFrame) -> DataFrame:
    """Add the cluster's mean sales in the immediately preceding season, falling back to its all-season mean."""
    season_window = _cluster_window().orderBy("id_season")
    previous_mean = mean_sales(over=season_window.rangeBetween(-1, -1))
    return totals.withColumns(
        {
            "season_mean": mean_sales(over=season_window.rangeBetween(0, 0)),
            "has_previous": previous_mean.isNotNull(),
            "cluster_demand_last_season": F.coalesce(
                previous_mean, mean_sales(over=_cluster_window())
            ),
        }
    )


def with_season_growth(totals: DataFrame) -> DataFrame:
    """Add growth since the cluster's previous selling season. With a zero or missing baseline, any sales give 1."""
    season_window = _cluster_window().orderBy("id_season")
    fallback_growth = (F.col("season_mean") > 0).cast("double")
    return (
        totals.withColumn(
            "season_mean", mean_sales(over=season_window.rangeBetween(0, 0))
        )
        .withColumn(
            "previous_mean",
            F.last("season_mean").over(
                season_window.rangeBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn(
            "cluster_season_growth",
            F.coalesce(
                _relative_change("season_mean", "previous_mean"), fallback_growth
            ),
        )
    )


def with_yoy_change(totals: DataFrame) -> DataFrame:
    """Add the relative change from the same `season_type` one ISO year earlier, or 0 if that had no sales."""
    year_window = _cluster_window("season_type").orderBy("iso_year")
    mean_cols = {
        "mean_sales": mean_sales(over=year_window.rangeBetween(0, 0)),
        "previous_mean": mean_sales(over=year_window.rangeBetween(-1, -1)),
    }
    yoy_change = F.coalesce(_relative_change("mean_sales", "previous_mean"), F.lit(0.0))
    return totals.withColumns(mean_cols).withColumn("cluster_yoy_change", yoy_change)


def with_peak_week(totals: DataFrame) -> DataFrame:
    """Add the mean sales at each age and the age at which they peak. Ties go to the earliest age."""
    sales_curve = totals.withColumn(
        "mean_sales",
        mean_sales(over=_cluster_window().orderBy(AGE_COL).rangeBetween(0, 0)),
    )
    peak_week = F.max_by(AGE_COL, F.struct(F.round("mean_sales", 9), -F.col(AGE_COL)))
    return sales_curve.withColumn(
        "cluster_peak_week", peak_week.over(_cluster_window())
    )


def with_demand_slope(totals: DataFrame) -> DataFrame:
    """Add the least-squares slope of weekly sales on age per cluster, or 0 if all its rows have the same age."""

    def sum_over_cluster(value: Column) -> Column:
        return F.sum(value).over(_cluster_window())

    row_count = F.col("row_count")
    centred_age = F.col("_age_gap")
    centred_df = totals.withColumn(
        "_age_gap",
        F.col(AGE_COL)
        - sum_over_cluster(F.col(AGE_COL) * row_count) / sum_over_cluster(row_count),
    )
    slope = F.try_divide(
        sum_over_cluster(centred_age * F.col("sales")),
        sum_over_cluster(centred_age * centred_age * row_count),
    )
    return centred_df.withColumn(
        "cluster_demand_slope", F.coalesce(slope, F.lit(0.0))
    ).drop("_age_gap")


def count_products_per_cluster(clustered_df: DataFrame) -> DataFrame:
    """Count distinct products per cluster. Accepts any DataFrame with `id` and the cluster column."""
    return clustered_df.groupBy(CLUSTER_COL).agg(
        F.count_distinct("id").alias("cluster_popularity")
    )


def _velocity_columns() -> list[Column]:
    return [
        mean_sales(in_first_weeks(weeks)).alias(name)
        for name, weeks in VELOCITY_WEEKS.items()
    ]


@dataclass(frozen=True)
class ClusterLookup:
    """A materialized lookup table with one row per cluster, plus defaults for unknown clusters and null values."""

    table: DataFrame
    defaults: dict[str, Any]

    def attach(self, df: DataFrame) -> DataFrame:
        return join_lookup(
            df, broadcast_if_small(self.table), CLUSTER_COL, self.defaults
        )


def compute_launch_velocities(age_totals: DataFrame) -> ClusterLookup:
    """Compute mean launch sales per cluster from materialized `aggregate_by_age` output, with global defaults."""
    early_rows = F.sum(F.when(in_first_weeks(LAUNCH_WEEKS), F.col("row_count"))).alias(
        "early_rows"
    )
    overall = age_totals.agg(*_velocity_columns()).first().asDict()
    return ClusterLookup(
        age_totals.groupBy(CLUSTER_COL).agg(early_rows, *_velocity_columns()),
        {"early_rows": 0, **overall},
    )


@dataclass(frozen=True)
class ClusterStatistics:
    """All cluster statistics fitted on history, in one materialized table keyed by cluster, season and ISO year."""

    table: DataFrame
    overall: dict[str, Any]

    @classmethod
    def fit(
        cls, clustered_history: DataFrame, clustered_photos: DataFrame
    ) -> ClusterStatistics:
        totals = materialize(
            aggregate_by_age(clustered_history, "id_season", "iso_year")
        )
        overall = totals.agg(
            *_velocity_columns(),
            mean_sales().alias("mean"),
            F.max("id_season").alias("season"),
        ).first()
        velocities = {
            name: F.coalesce(
                mean_sales(in_first_weeks(weeks), _cluster_window()),
                F.lit(overall[name]),
            )
            for name, weeks in VELOCITY_WEEKS.items()
        }
        stats_df = totals.withColumns({"season_type": season_type(), **velocities})
        for transform in (
            with_last_season,
            with_season_growth,
            with_yoy_change,
            with_peak_week,
            with_demand_slope,
        ):
            stats_df = transform(stats_df)
        stats_df = stats_df.join(
            count_products_per_cluster(clustered_photos), CLUSTER_COL
        )
        table = roll_up(
            stats_df, CLUSTER_COL, "id_season", "iso_year", *CLUSTER_FEATURES
        )
        return cls(materialize(table), overall.asDict())

    def attach(self, clustered_history: DataFrame) -> DataFrame:
        """Left-join the statistics onto history rows by cluster, season and ISO year."""
        stats_df = broadcast_if_small(self.table.drop("row_count", "sales"))
        return clustered_history.join(
            stats_df, [CLUSTER_COL, "id_season", "iso_year"], "left"
        )

    def outlook(self) -> ClusterLookup:
        """Build the cluster lookup for new products, treating the latest season in history as their previous one."""
        is_latest_season = F.col("id_season") == F.lit(self.overall["season"])
        latest_row_count = F.when(is_latest_season, F.col("row_count"))
        agg_exprs = {name: F.max(name) for name in CLUSTER_FEATURES} | {
            "cluster_demand_last_season": F.coalesce(
                mean_sales(is_latest_season), mean_sales()
            ),
            "cluster_season_growth": F.max(
                F.when(is_latest_season, F.col("cluster_season_growth"))
            ),
            "cluster_yoy_change": F.sum(latest_row_count * F.col("cluster_yoy_change"))
            / F.sum(latest_row_count),
        }
        defaults = dict.fromkeys(CLUSTER_FEATURES, 0) | {
            **{name: self.overall[name] for name in VELOCITY_WEEKS},
            "cluster_demand_last_season": self.overall["mean"],
            "cluster_peak_week": DEFAULT_PEAK_WEEK,
        }
        table = self.table.groupBy(CLUSTER_COL).agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        return ClusterLookup(table, defaults)
