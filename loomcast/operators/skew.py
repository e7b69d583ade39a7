"""Handle data skew by processing hot keys separately, so that the remaining keys can use the cheapest plan."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomcast.runtime import broadcast_if_small, is_broadcastable, materialize

HOT_GROUP_ROWS = 10_000

Transform = Callable[[DataFrame], DataFrame]


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_rows: int = HOT_GROUP_ROWS
) -> DataFrame | None:
    """Return the materialized keys of the groups with more than `hot_rows` rows, or None if there are none.

    This costs one pre-aggregated pass over the key columns.
    """
    group_sizes_df = df.groupBy(*keys).agg(F.count("*").alias("_size"))
    hot_keys_df = group_sizes_df.filter(F.col("_size") > hot_rows).select(*keys)
    return (
        None if hot_keys_df.isEmpty() else broadcast_if_small(materialize(hot_keys_df))
    )


def apply_with_skew_split(
    df: DataFrame,
    hot_keys_df: DataFrame | None,
    regular_fn: Transform,
    hot_fn: Transform,
) -> DataFrame:
    """Apply `hot_fn` to the rows with a key from `find_hot_keys` and `regular_fn` to the rest, then union them."""
    if hot_keys_df is None:
        return regular_fn(df)
    regular_df, hot_df = (
        df.join(hot_keys_df, hot_keys_df.columns, how).select(df.columns)
        for how in ("left_anti", "left_semi")
    )
    return regular_fn(regular_df).unionByName(hot_fn(hot_df))


def merge_duplicate_keys(
    df: DataFrame, keys: Sequence[str], merge_fn: Transform
) -> DataFrame:
    """Deduplicate a materialized DataFrame, with the same result as `merge_fn(df)`.

    `merge_fn` must group by `keys` and leave the values of single-row groups unchanged. If few keys are duplicated,
    only their rows are shuffled and materialized again, and all other rows are read directly from the input.
    """
    hashed_df = df.withColumn("_hash", F.xxhash64(*keys))
    duplicate_hashes_df = materialize(
        hashed_df.groupBy("_hash").count().filter(F.col("count") > 1).select("_hash")
    )
    if not is_broadcastable(duplicate_hashes_df):
        return materialize(merge_fn(df))
    unique_df, duplicates_df = (
        hashed_df.join(F.broadcast(duplicate_hashes_df), "_hash", how)
        for how in ("left_anti", "left_semi")
    )
    merged_df = materialize(merge_fn(duplicates_df.drop("_hash")))
    return unique_df.select(merged_df.columns).unionByName(merged_df)
