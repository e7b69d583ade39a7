"""Spark session utilities for jobs: shared scratch storage, concurrent execution and metrics logging."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import accumulate
from typing import Any
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from loomcast.errors import InputError
from loomcast.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

MAX_PARALLEL_STEPS = 8
BROADCAST_BYTES = 8 * 2**20

_SCRATCH_NAME = f"loomcast-scratch-{uuid.uuid4().hex}"
_scratch_folders: set[str] = set()

log = logging.getLogger("loomcast")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise InputError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="loomcast-"))
    return checkpoint_dir or sc.getCheckpointDir()


def new_output_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder for a job with no explicit output path."""
    return files.join(
        get_shared_folder(spark), "loomcast-outputs", f"{purpose}-{uuid.uuid4().hex}"
    )


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path for temporary data that is only needed while this process runs."""
    scratch_root = files.join(get_shared_folder(spark), _SCRATCH_NAME)
    _scratch_folders.add(scratch_root)
    return files.join(scratch_root, uuid.uuid4().hex)


def clear_scratch(spark: SparkSession) -> None:
    """Delete the scratch tables written by this process, invalidating any DataFrames that read from them."""
    while _scratch_folders:
        files.remove(spark, _scratch_folders.pop())


def materialize(frame: DataFrame) -> DataFrame:
    """Write `frame` to Parquet in the shared folder and read it back, so that it is computed only once.

    The result survives executor loss, supports column pruning and gives the join planner accurate size statistics.
    """
    spark = frame.sparkSession
    path = new_scratch_folder(spark)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def materialized(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize `frame` for a `with` block and delete the table on exit. Use for steps that repeat indefinitely."""
    spark = frame.sparkSession
    path = new_scratch_folder(spark)
    try:
        frame.write.parquet(path)
        yield spark.read.schema(frame.schema).parquet(path)
    finally:
        files.remove(spark, path)


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a file-backed table, or a subset or aggregate of one, if its input files are small.

    Broadcasting avoids shuffling the rows of hot keys. A larger lookup uses a shuffle join, where adaptive query
    execution splits skewed partitions.
    """
    return lookup.hint("broadcast") if is_broadcastable(lookup) else lookup


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether `table` is file-backed and its total file size is within the broadcast threshold."""
    paths = table.inputFiles()
    cumulative_sizes = accumulate(
        files.size(table.sparkSession, unquote(path)) for path in paths
    )
    return bool(paths) and all(size <= BROADCAST_BYTES for size in cumulative_sizes)


def ensure_parallelism(table: DataFrame) -> DataFrame:
    """Repartition a file-backed table across all cores if it has too few splits, as is common for compressed text."""
    parallelism = table.sparkSession.sparkContext.defaultParallelism
    return (
        table.repartition(parallelism)
        if 2 * table.rdd.getNumPartitions() <= parallelism
        else table
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that small stages don't leave the cluster idle."""
    get_shared_folder(spark)
    with ThreadPoolExecutor(max_workers=MAX_PARALLEL_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(lambda frame=frame: materialize(frame) for frame in dfs)
    )


def report(title: str, figures: Mapping[str, Any] | DataFrame) -> dict[str, Any]:
    """Log metrics from a mapping or a single-row DataFrame and return them as a dict."""
    if isinstance(figures, DataFrame):
        figures = figures.first().asDict()
    log.info(
        "%s: %s", title, ", ".join(f"{name}={value}" for name, value in figures.items())
    )
    return dict(figures)
