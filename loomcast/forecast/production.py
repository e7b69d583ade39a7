"""Production quantities: weekly forecasts summed per product, multiplied by the safety factor and rounded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomcast.errors import InputError
from loomcast.features.panel import AGE_COL
from loomcast.forecast.weekly import RAW_PREDICTION_COL
from loomcast.functions.numbers import round_for_comparison, round_to_units
from loomcast.operators.frames import create_small_df
from loomcast.settings import SAFETY_FACTOR

WHAT_IF_FACTORS_PCT = range(100, 151)
WHAT_IF_HORIZONS = (10, 15, 20, 25, 30)


def get_catalogue_ids(catalogue: DataFrame) -> DataFrame:
    return catalogue.select("id").distinct()


def total_aggregates() -> list[Column]:
    """Return the per-product aggregate expressions used to derive the production quantity."""
    return [
        F.count("*").cast("int").alias("num_weeks"),
        F.sum(RAW_PREDICTION_COL).alias("raw_total"),
        F.count_if(F.col(RAW_PREDICTION_COL) > 0).cast("int").alias("positive_weeks"),
    ]


def production(
    safety_factor: float | Column = SAFETY_FACTOR, at_least_one: bool = True
) -> Column:
    """Compute the production quantity from the `total_aggregates` columns.

    With `at_least_one`, a product with any positive forecast week gets at least one unit.
    """
    return round_to_units(
        F.col("raw_total") * safety_factor,
        (F.col("positive_weeks") > 0) if at_least_one else None,
    )


def compute_catalogue_totals(
    weekly: DataFrame, catalogue: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Compute `total_aggregates` and `extra_aggs` per catalogue id. All are null for ids without a forecast."""
    return get_catalogue_ids(catalogue).join(
        weekly.groupBy("id").agg(*total_aggregates(), *extra_aggs), "id", "left"
    )


def production_plan(
    weekly: DataFrame, catalogue: DataFrame, safety_factor: float = SAFETY_FACTOR
) -> DataFrame:
    """Return `id` and `production` for each catalogue id. Ids without a forecast get 0."""
    return compute_catalogue_totals(weekly, catalogue).select(
        "id", production(safety_factor).alias("production")
    )


def validate_plan_coverage(plan: DataFrame, catalogue: DataFrame) -> None:
    """Raise `InputError` unless the plan has exactly one row per catalogue id and no other rows."""
    tagged_ids = plan.select("id", F.lit(True).alias("planned")).union(
        catalogue.select("id", F.lit(False))
    )
    is_planned = F.col("planned")
    id_checks = tagged_ids.groupBy("id").agg(
        ((F.count_if(is_planned) == 1) & F.bool_or(~is_planned)).alias("is_right")
    )
    mismatch_count = id_checks.filter(~F.col("is_right")).count()
    if mismatch_count:
        raise InputError(
            f"The production plan and the catalogue disagree on {mismatch_count} ids."
        )


def summarize_plan(plan: DataFrame) -> DataFrame:
    """Return one row of summary statistics for the plan, including the number of products at 0 and at 1 unit."""
    quantity = F.col("production")
    return plan.agg(
        F.count("*").alias("products"),
        F.sum(quantity).alias("total_production"),
        F.avg(quantity).alias("mean_production"),
        F.stddev_samp(quantity).alias("std_production"),
        F.min(quantity).alias("min_production"),
        F.max(quantity).alias("max_production"),
        F.count_if(quantity == 0).alias("at_zero"),
        F.count_if(quantity == 1).alias("at_one"),
    )


def get_plan_extremes(plan: DataFrame, n: int = 10) -> DataFrame:
    """Return the top and bottom `n` quantities with their `side` and rank (`place`). Ties go to the smaller id."""

    def rank_top_n(side: str, sign: int) -> DataFrame:
        keyed = plan.select(
            (F.col("production") * sign).alias("key"), "id", "production"
        )
        top_n = (
            keyed.orderBy("key", "id")
            .limit(n)
            .agg(F.sort_array(F.collect_list(F.struct("*"))).alias("rows"))
        )
        ranked = top_n.select(
            F.lit(side).alias("side"), F.posexplode("rows").alias("before", "row")
        )
        return ranked.select(
            "side", (F.col("before") + 1).alias("place"), "row.id", "row.production"
        )

    return rank_top_n("top", -1).union(rank_top_n("bottom", 1))


def audit_rounding(
    weekly: DataFrame, catalogue: DataFrame, safety_factor: float = SAFETY_FACTOR
) -> DataFrame:
    """Return one row counting the products that round to 0 and how many of those the one-unit minimum raises to 1."""
    total = round_for_comparison(F.col("raw_total") * safety_factor)
    rounded_to_zero = total <= 0.5
    has_positive_week = F.col("positive_weeks") > 0
    return compute_catalogue_totals(weekly, catalogue).agg(
        F.count("*").alias("products"),
        F.count_if(F.col("raw_total").isNull()).alias("unscored"),
        F.count_if(total <= 0).alias("non_positive"),
        F.count_if(rounded_to_zero).alias("rounded_to_zero"),
        F.count_if(rounded_to_zero & has_positive_week).alias("raised_to_one"),
        F.count_if(rounded_to_zero & ~has_positive_week).alias("still_zero"),
    )


def run_what_if_scenarios(
    weekly: DataFrame,
    catalogue: DataFrame,
    factors_pct: Sequence[int] = WHAT_IF_FACTORS_PCT,
    horizons: Sequence[int] = WHAT_IF_HORIZONS,
) -> DataFrame:
    """Compute plan totals for each combination of safety factor and horizon.

    All horizons are summed in a single aggregation. Scenarios are exploded only afterwards and are partially
    aggregated before being shuffled.
    """

    def aggregate_horizon(horizon: int) -> Column:
        raw_prediction = F.when(F.col(AGE_COL) <= horizon, F.col(RAW_PREDICTION_COL))
        return F.struct(
            F.lit(horizon).alias("max_weeks"),
            F.sum(raw_prediction).alias("raw_total"),
            F.count_if(raw_prediction > 0).alias("positive_weeks"),
        )

    totals = weekly.groupBy("id").agg(
        F.array(*map(aggregate_horizon, horizons)).alias("horizons")
    )
    scenarios = totals.join(get_catalogue_ids(catalogue), "id").select(
        F.inline("horizons")
    )
    quantities = scenarios.withColumn(
        "factor_pct", F.explode(F.lit(list(factors_pct)))
    ).withColumn("production", production(F.col("factor_pct") / 100))
    scenario_totals = quantities.groupBy("factor_pct", "max_weeks").agg(
        F.sum("production").alias("total_production"),
        F.max("production").alias("max_production"),
        F.count_if(F.col("production") > 0).alias("produced"),
    )
    combinations = ((factor, horizon) for factor in factors_pct for horizon in horizons)
    scenario_grid = create_small_df(
        weekly.sparkSession, combinations, "factor_pct int, max_weeks int"
    )
    product_count = get_catalogue_ids(catalogue).agg(F.count("*")).scalar()
    return (
        scenario_grid.withColumn("products", product_count)
        .join(scenario_totals, ["factor_pct", "max_weeks"], "left")
        .fillna(0)
        .withColumn("zero_products", F.col("products") - F.col("produced"))
        .drop("produced")
    )
