"""Shared helpers for reading, keying and sharding document DataFrames."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomcast.runtime import broadcast_if_small

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"

ROW_KEY = ["row_id", "row_hash"]
SHARD_BYTES = 4 * 2**20


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")


def row_key() -> list[Column]:
    """Return a composite key that identifies a row even if its ID is null or shared with a different text."""
    doc_id = F.col("doc_id").cast("long")
    return [
        F.coalesce(doc_id, F.lit(0)).alias("row_id"),
        F.xxhash64(doc_id, text_or_empty()).alias("row_hash"),
    ]


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id`, a non-null `text` and the `ROW_KEY` columns."""
    return documents.select(F.col("doc_id").cast("long"), text_or_empty(), *row_key())


def exclude_rows(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join documents against the materialized `rejected` table on `ROW_KEY`, preserving all columns."""
    keyed_documents = documents.select(F.struct("*").alias("row"), *row_key())
    return keyed_documents.join(
        broadcast_if_small(rejected.select(ROW_KEY)), ROW_KEY, "left_anti"
    ).select("row.*")


def compute_shard_count(
    df: DataFrame, row_size: Column, shard_size: int = SHARD_BYTES
) -> int:
    """Return the number of shards needed for about `shard_size` each, and at least enough to use all cores."""
    total_size = df.agg(F.sum(row_size)).first()[0] or 0
    return max(
        math.ceil(total_size / shard_size),
        3 * df.sparkSession.sparkContext.defaultParallelism,
    )


def shard_id(hash_column: str, num_shards: int) -> Column:
    """Map a hash column to a shard ID. It is non-nullable so that all consumers of a sharded DataFrame reuse one shuffle."""
    return F.coalesce(F.pmod(hash_column, F.lit(num_shards)).cast("int"), F.lit(0))
