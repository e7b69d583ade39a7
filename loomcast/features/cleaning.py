"""Cleaning of raw history and catalogue rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomcast.functions.calendar import is_fall
from loomcast.functions.numbers import non_negative
from loomcast.runtime import broadcast_if_small, materialize
from loomcast.settings import (
    MISSING_ATTRIBUTE,
    GARMENT_ATTRIBUTES,
    NOT_APPLICABLE_ATTRIBUTE,
    DEFAULT_PRINT_TYPE,
    SPARSE_COLUMNS,
)


def deduplicate_products(catalogue: DataFrame) -> DataFrame:
    """Deduplicate the catalogue by id. Rows that share an id are identical, so any one can be kept."""
    return catalogue.dropDuplicates(["id"])


def compute_attribute_applicability(history: DataFrame) -> DataFrame:
    """Determine which garment attributes each family ever populates in raw history, and how to fill their nulls.

    For example, a null waist type means "missing" for trousers but "not applicable" for a scarf.
    """
    non_null_counts = history.groupBy("family").agg(
        F.count("*").alias("row_count"),
        *(F.count(name).alias(name) for name in GARMENT_ATTRIBUTES),
    )
    is_applicable = F.col("filled_rows") > 0
    return non_null_counts.unpivot(
        ["family", "row_count"], list(GARMENT_ATTRIBUTES), "attribute", "filled_rows"
    ).select(
        "family",
        "attribute",
        "row_count",
        "filled_rows",
        is_applicable.alias("applicable"),
        F.when(is_applicable, MISSING_ATTRIBUTE)
        .otherwise(NOT_APPLICABLE_ATTRIBUTE)
        .alias("fill_value"),
    )


def build_fill_lookup(applicability: DataFrame) -> DataFrame:
    """Materialize the fill-value lookup: one row per family, with an `<attribute>_fill` column per attribute."""
    fill_cols = (
        F.max(F.when(F.col("attribute") == name, F.col("fill_value"))).alias(
            f"{name}_fill"
        )
        for name in GARMENT_ATTRIBUTES
    )
    return materialize(applicability.groupBy("family").agg(*fill_cols))


def fit_fill_values(history: DataFrame) -> DataFrame:
    return build_fill_lookup(compute_attribute_applicability(history))


def clean_history(history: DataFrame, fill_lookup: DataFrame) -> DataFrame:
    """Fill null attributes, add `is_fall` and clip negative sales and demand to 0. No rows are dropped."""
    return _clean_products(history, fill_lookup).withColumns(
        {n: non_negative(n) for n in ("weekly_sales", "weekly_demand")}
    )


def clean_catalogue(catalogue: DataFrame, fill_lookup: DataFrame) -> DataFrame:
    """Deduplicate products, fill null attributes and add `is_fall`. Nulls in unknown families are "not applicable"."""
    return _clean_products(deduplicate_products(catalogue), fill_lookup)


def _clean_products(products: DataFrame, fill_lookup: DataFrame) -> DataFrame:
    fill_exprs = {
        name: F.coalesce(name, f"{name}_fill", F.lit(NOT_APPLICABLE_ATTRIBUTE))
        for name in GARMENT_ATTRIBUTES
    }
    fill_exprs["print_type"] = F.coalesce("print_type", F.lit(DEFAULT_PRINT_TYPE))
    output_cols = [name for name in products.columns if name not in SPARSE_COLUMNS]
    joined_df = products.join(broadcast_if_small(fill_lookup), "family", "left")
    return joined_df.withColumns(fill_exprs).select(
        *output_cols, is_fall().alias("is_fall")
    )
