"""Product-week panel of the sales history, and the totals from which all sales statistics are derived.

Totals have `row_count` and `sales`, the sum of non-negative weekly sales. Both are additive and roll up to any coarser
grain, so history is aggregated only once and every mean is a ratio of two sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loomcast.functions.calendar import is_fall, peak_flags
from loomcast.functions.numbers import units_sold
from loomcast.operators.skew import HOT_GROUP_ROWS, find_hot_keys, apply_with_skew_split
from loomcast.runtime import broadcast_if_small, materialize
from loomcast.settings import LAUNCH_WEEKS

PRODUCT_SEASON_KEY = ["id", "id_season"]
PRODUCT_WEEK_KEY = [*PRODUCT_SEASON_KEY, "iso_year", "num_week_iso"]
AGE_COL = "weeks_since_launch"


def sales_totals(history: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate history into `row_count` and `sales` by the given keys."""
    return history.groupBy(*keys).agg(
        F.count("*").alias("row_count"), F.sum(units_sold()).alias("sales")
    )


def compute_weekly_totals(history: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate by product, season, week and `extra_keys`, and add the age (earlier selling weeks in the season).

    Ranking after aggregation bounds each window partition by the number of weeks, however many rows a product has.
    """
    return sales_totals(history, *PRODUCT_WEEK_KEY, *extra_keys).withColumn(
        AGE_COL, age_in_season()
    )


def compute_totals_with_age(history: DataFrame, *extra_keys: str) -> DataFrame:
    """Return totals with age, ready to roll up. Skips the window if `history` already has the age column."""
    if AGE_COL not in history.columns:
        return compute_weekly_totals(history, *extra_keys)
    return history.select(
        *PRODUCT_WEEK_KEY,
        *extra_keys,
        F.lit(1).alias("row_count"),
        units_sold().alias("sales"),
        AGE_COL,
    )


def age_in_season() -> Column:
    """Return the number of distinct earlier weeks for the same product and season."""
    return _rank_in_season("iso_year", "num_week_iso")


def roll_up(totals: DataFrame, *keys: str | Column) -> DataFrame:
    """Re-aggregate totals to a coarser grain."""
    return totals.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"), F.sum("sales").alias("sales")
    )


def roll_up_with_launch(weekly_totals: DataFrame, *keys: str) -> DataFrame:
    """Roll up `compute_totals_with_age` output, adding `early_rows` and `early_sales` for the launch weeks."""
    is_launch_week = in_first_weeks(LAUNCH_WEEKS)
    return weekly_totals.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("sales").alias("sales"),
        F.sum(F.when(is_launch_week, F.col("row_count"))).alias("early_rows"),
        F.sum(F.when(is_launch_week, F.col("sales"))).alias("early_sales"),
    )


def launch_velocity(over: WindowSpec | None = None) -> Column:
    """Compute mean launch-week sales from totals, as an aggregate or over a window."""
    return _ratio(F.sum("early_sales"), F.sum("early_rows"), over)


def mean_sales(
    condition: Column | None = None, over: WindowSpec | None = None
) -> Column:
    """Compute mean weekly sales from totals, as an aggregate or over a window. Null if no rows match."""
    sales, row_count = (
        F.sum(name if condition is None else F.when(condition, F.col(name)))
        for name in ("sales", "row_count")
    )
    return _ratio(sales, row_count, over)


def in_first_weeks(num_weeks: int) -> Column:
    return F.col(AGE_COL) < num_weeks


def with_weeks_since_launch(
    history: DataFrame, hot_key_threshold: int = HOT_GROUP_ROWS
) -> DataFrame:
    """Add the age column to history rows.

    Non-skewed keys use a single window, which also co-locates a product's repeated attributes so they compress well.
    Hot keys instead get their age by joining to a lookup of their distinct weeks.
    """
    hot_keys = find_hot_keys(history, PRODUCT_SEASON_KEY, hot_key_threshold)

    def join_age_lookup(hot_df: DataFrame) -> DataFrame:
        age_lookup = materialize(
            compute_weekly_totals(hot_df).select(*PRODUCT_WEEK_KEY, AGE_COL)
        )
        return hot_df.join(broadcast_if_small(age_lookup), PRODUCT_WEEK_KEY)

    return apply_with_skew_split(
        history,
        hot_keys,
        lambda df: df.withColumn(AGE_COL, age_in_season()),
        join_age_lookup,
    )


def build_launch_calendar(history: DataFrame) -> DataFrame:
    """Return each product's selling weeks with their age and seasonal flags.

    `week_number_rank` is the age ranked by week number alone. It is wrong when a product's season spans two years.
    """
    calendar_cols = {
        "week_number_rank": _rank_in_season("num_week_iso"),
        "is_fall": is_fall(),
        **peak_flags(),
    }
    return compute_weekly_totals(history).drop("sales").withColumns(calendar_cols)


def _ratio(sales: Column, row_count: Column, over: WindowSpec | None) -> Column:
    return (
        sales / row_count if over is None else sales.over(over) / row_count.over(over)
    )


def _rank_in_season(*order_cols: str) -> Column:
    return (
        F.dense_rank().over(
            Window.partitionBy(*PRODUCT_SEASON_KEY).orderBy(*order_cols)
        )
        - 1
    )
