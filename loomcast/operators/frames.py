"""Helpers for creating and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow gives it a known size and avoids a Python worker."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def add_literal_columns(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    return df.withColumns({name: F.lit(value) for name, value in values.items()})


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, defaults: Mapping[str, Any]
) -> DataFrame:
    """Left join the columns in `defaults` from a lookup table with unique keys, filling nulls with the defaults."""
    filled_cols = (
        F.coalesce(name, F.lit(value)).alias(name) for name, value in defaults.items()
    )
    return df.join(lookup_df.select(join_key, *defaults), join_key, "left").select(
        *df.columns, *filled_cols
    )


def unpivot_features(
    df: DataFrame,
    features: Sequence[str],
    data_type: str = "double",
    keep: Sequence[str | Column] = (),
) -> DataFrame:
    """Unpivot to one row per input row and feature, with the `keep` columns, `feature` (name) and `feature_value`."""
    value_cols = [F.col(feature).cast(data_type).alias(feature) for feature in features]
    return df.unpivot(list(keep), value_cols, "feature", "feature_value")


def top_n_per_group(
    df: DataFrame, keys: Sequence, order_by: Sequence, n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    Spark applies the limit within each task before the shuffle, so a hot group is never sent to one task in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)
