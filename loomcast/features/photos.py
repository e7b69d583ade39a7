"""Embedding vectors of product photos.

The embedding string makes up most of a history row's size and repeats every week. It is therefore parsed once per
product and photo, and joined back to history on `id` and a hash of the string.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomcast.functions.calendar import week_order
from loomcast.functions.text import parse_embedding
from loomcast.operators.batches import to_weighted_points
from loomcast.operators.skew import merge_duplicate_keys
from loomcast.runtime import broadcast_if_small, materialize

PHOTO_KEY_COLUMNS = ["id", "photo_key"]

_TEXT_PREFIX_LENGTH = 24


def photo_key() -> Column:
    return F.xxhash64("image_embedding")


def is_past() -> Column:
    return F.col("origin") == "history"


def deduplicate_photos(
    history: DataFrame | None = None, catalogue: DataFrame | None = None
) -> DataFrame:
    """Deduplicate by `origin`, product and embedding, adding a nullable `vector`, `row_count` and `first_shown`."""
    sources = (("history", history, week_order()), ("new", catalogue, F.lit(0)))
    source_dfs = (
        df.select(
            F.lit(origin).alias("origin"),
            "id",
            "image_embedding",
            sort_key.alias("shown"),
        )
        for origin, df, sort_key in sources
        if df is not None
    )
    photos = (
        reduce(DataFrame.union, source_dfs)
        .groupBy("origin", "id", "image_embedding")
        .agg(F.count("*").alias("row_count"), F.min("shown").alias("first_shown"))
    )
    return photos.withColumns({"photo_key": photo_key(), "vector": parse_embedding()})


def materialize_photos(history: DataFrame) -> DataFrame:
    """Materialize history's deduplicated photos, truncating embedding strings to what `get_first_vectors` needs.

    The string is the tie-breaker between a product's photos that first appear in the same week, and a prefix is almost
    always enough. Products with a prefix collision are re-read and keep their full strings.
    """
    prefix = F.substring("image_embedding", 1, _TEXT_PREFIX_LENGTH)
    photos = materialize(
        deduplicate_photos(history).withColumn("image_embedding", prefix)
    )
    product_hash = F.xxhash64("id")
    prefix_groups = photos.filter(F.col("vector").isNotNull()).groupBy(
        product_hash.alias("_product"), "first_shown", prefix
    )
    tied_products = materialize(
        prefix_groups.count().filter(F.col("count") > 1).select("_product")
    )
    if tied_products.isEmpty():
        return photos
    join_args = broadcast_if_small(tied_products), product_hash == F.col("_product")
    untruncated_photos = materialize(
        deduplicate_photos(history.join(*join_args, "left_semi"))
    )
    return photos.join(*join_args, "left_anti").unionByName(untruncated_photos)


def get_first_vectors(photos: DataFrame) -> DataFrame:
    """Return each product's earliest valid `vector`, with the product's `row_count` and `invalid_rows`."""
    is_valid = F.col("vector").isNotNull()
    return photos.groupBy("origin", "id").agg(
        F.sum("row_count").alias("row_count"),
        F.sum(F.when(is_valid, 0).otherwise(F.col("row_count"))).alias("invalid_rows"),
        F.min_by(
            "vector", F.when(is_valid, F.struct("first_shown", "image_embedding"))
        ).alias("vector"),
    )


def get_first_vectors_from_stored(photos: DataFrame) -> DataFrame:
    """Return `origin`, `id` and first `vector` from materialized photos. Only multi-photo products are shuffled."""
    product_key = ["origin", "id"]
    return merge_duplicate_keys(
        photos,
        product_key,
        lambda df: get_first_vectors(df).select(*product_key, "vector"),
    )


def get_weighted_vectors(photos: DataFrame) -> DataFrame:
    """Return the valid vectors of materialized photos, each with its history row count as `weight`."""
    return to_weighted_points(
        photos.filter(F.col("vector").isNotNull()), "vector", "row_count", "photo_key"
    )


def with_photo_key(history: DataFrame) -> DataFrame:
    """Replace each history row's embedding string with its `photo_key`."""
    return history.withColumn("photo_key", photo_key()).drop("image_embedding")


def with_photo_columns(history: DataFrame, photo_features: DataFrame) -> DataFrame:
    """Left-join `photo_features` onto history, replacing the embedding string or `photo_key` column."""
    keyed_df = history if "photo_key" in history.columns else with_photo_key(history)
    return keyed_df.join(photo_features, PHOTO_KEY_COLUMNS, "left").drop("photo_key")
