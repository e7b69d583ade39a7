"""Matrix-valued aggregations, and bounded sampling to initialize iterative algorithms."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from math import ceil, log
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomcast.functions.vectors import to_matrix

FAN_IN = 16
BLOCK_ROWS = 1024

Summary = TypeVar("Summary")


def reduce_batches(
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], Summary],
    combine: Callable[[Summary, Summary], Summary],
    fan_in: int = FAN_IN,
) -> Summary | None:
    """Summarise each Arrow batch of a materialized DataFrame and merge the summaries. Return None if it is empty.

    A summary's size must not depend on the number of rows. Summaries are tree-aggregated, about `fan_in` at a time.
    """

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = map(summarize, batches)
        for first in summaries:
            yield pa.record_batch(
                {"summary": [pickle.dumps(reduce(combine, summaries, first))]}
            )

    summaries = df.mapInArrow(reduce_partition, "summary binary").rdd.map(
        lambda row: pickle.loads(row.summary)
    )
    return _merged(summaries, combine, fan_in)


@contextmanager
def cached_blocks(points: DataFrame) -> Iterator[RDD[tuple[np.ndarray, np.ndarray]]]:
    """Cache materialized `to_weighted_points` output as (matrix, weights) blocks, to decode it once for all passes."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[row_slice]
            for batch in batches
            for row_slice in block_slices(len(batch))
        ):
            yield pa.record_batch(
                {
                    "block": [
                        pickle.dumps(
                            (to_matrix(block["vector"]), block["weight"].to_numpy())
                        )
                    ]
                }
            )

    serialized_df = points.select("vector", "weight").mapInArrow(
        serialize_blocks, "block binary"
    )
    blocks = serialized_df.rdd.map(lambda row: pickle.loads(row.block)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        yield blocks
    finally:
        blocks.unpersist()


def sum_blocks(
    blocks: RDD, compute_sums: Callable[[np.ndarray, np.ndarray], list[np.ndarray]]
) -> list[np.ndarray]:
    """Apply `compute_sums(vectors, weights)` to each block from `cached_blocks` and sum the results element-wise."""

    def sum_partition(partition: Iterator[tuple]) -> Iterator[list[np.ndarray]]:
        sums = (compute_sums(*block) for block in partition)
        for first in sums:
            yield reduce(add_arrays, sums, first)

    return _merged(blocks.mapPartitions(sum_partition), add_arrays, FAN_IN)


def _merged(
    summaries: RDD[Summary], combine: Callable[[Summary, Summary], Summary], fan_in: int
) -> Summary | None:
    def merge(acc: Summary | None, summary: Summary | None) -> Summary | None:
        return (
            summary
            if acc is None
            else acc if summary is None else combine(acc, summary)
        )

    return summaries.treeAggregate(
        None, merge, merge, depth=ceil(log(summaries.getNumPartitions() + 2, fan_in))
    )


def block_slices(num_rows: int, block_size: int = BLOCK_ROWS) -> list[slice]:
    """Return slices that split a batch into blocks, which bounds the size of matrix products."""
    return [
        slice(start, start + block_size) for start in range(0, num_rows, block_size)
    ]


def add_arrays(
    left: Iterable[np.ndarray], right: Iterable[np.ndarray]
) -> list[np.ndarray]:
    """Add two sequences of arrays pairwise. Can be used as the `combine` function of `reduce_batches`."""
    return [a + b for a, b in zip(left, right)]


def to_weighted_points(
    df: DataFrame, vector_col: Column | str, weight_col: Column | str, source_col: str
) -> DataFrame:
    """Project rows to `vector`, `weight` and a sampling `key`.

    The key hashes `source_col`, the raw input of the vector, because floating-point rounding in a computed vector
    depends on summation order. The same data therefore gives the same sample and fit regardless of partitioning.
    """
    return df.select(vector_col, weight_col, F.xxhash64(source_col)).toDF(
        "vector", "weight", "key"
    )


def sample_vectors(
    points: DataFrame, sample_size: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample about `sample_size` rows, at most about twice that, from non-empty `to_weighted_points` output.

    Points with higher weights are more likely to be sampled. The returned inverse-probability weights correct for this.
    """
    num_points, total_weight = points.agg(F.count("*"), F.sum("weight")).first()
    probability = F.least(
        F.greatest(F.col("weight") / total_weight, F.lit(1 / num_points)) * sample_size,
        F.lit(1.0),
    )
    uniform = F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(2**53)) / 2**53
    sampled_df = points.filter(uniform < probability).select(
        "vector", (F.col("weight") / probability).alias("weight"), uniform.alias("lot")
    )
    sample = sampled_df.toArrow().sort_by("lot")
    return to_matrix(sample["vector"]), sample["weight"].to_numpy()
