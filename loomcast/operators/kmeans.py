"""Weighted k-means that selects the best of several Spark ML runs, each fitted on all points.

If the points span more than one task, Spark ML only initializes each run and performs its first iteration. All runs
then continue in shared passes over one cached copy of the points, and converge to the same centres as Spark ML would.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomcast.functions.vectors import to_matrix
from loomcast.operators.batches import cached_blocks, block_slices, sum_blocks
from loomcast.operators.skew import merge_duplicate_keys
from loomcast.runtime import log, materialize, get_shared_folder, run_concurrently
from loomcast.settings import SEED

STARTS = 10
MAX_PASSES = 300

# Convergence tolerance on centre movement. In effect, a run converges once no point changes its cluster.
AT_REST = 1e-9

# Runs execute concurrently and every pass is a Spark job, so tasks must be large enough to amortize scheduling.
_POINTS_PER_TASK = 100_000


@dataclass(frozen=True)
class Clustering:
    """Centres in lexicographic order, and the inertia (weighted sum of squared distances to the nearest centre)."""

    centres: np.ndarray
    inertia: float

    @classmethod
    def best_of(cls, results: list[tuple[np.ndarray, float]]) -> Clustering:
        """Return the first (centres, inertia) result whose inertia is within rounding error of the minimum."""
        min_inertia = min(inertia for _, inertia in results)
        centres, inertia = next(
            result for result in results if result[1] <= min_inertia * (1 + 1e-12)
        )
        return cls(centres[np.lexsort(centres.T[::-1])], inertia)


def deduplicate_points(points: DataFrame, is_materialized: bool = False) -> DataFrame:
    """Deduplicate `to_weighted_points` output by vector, summing the weights. The result is materialized."""
    agg_exprs = F.sum("weight").alias("weight"), F.min("key").alias("key")
    materialized_df = points if is_materialized else materialize(points)
    return merge_duplicate_keys(
        materialized_df, ["vector"], lambda df: df.groupBy("vector").agg(*agg_exprs)
    )


def fit_kmeans(
    points: DataFrame,
    count: int,
    starts: int = STARTS,
    seed: int = SEED,
    max_passes: int = MAX_PASSES,
) -> Clustering:
    """Cluster `deduplicate_points` output into `count` clusters and return the best of `starts` runs.

    If there are at most `count` points, each point becomes a centre.
    """
    num_points, mean_weight = points.agg(F.count("*"), F.avg("weight")).first()
    if not num_points:
        return Clustering(np.empty((0, 0)), 0.0)
    if num_points <= count:
        return Clustering.best_of(
            [(to_matrix(points.select("vector").toArrow()["vector"]), 0.0)]
        )

    # Spark ML ignores weights during initialization, so split high-weight points into copies of about average weight.
    num_copies = F.ceil(F.col("weight") / mean_weight).cast("int")
    split_weights = F.explode(F.array_repeat(F.col("weight") / num_copies, num_copies))
    num_partitions = ceil(num_points / _POINTS_PER_TASK)
    partitioned_df = points.repartition(num_partitions, "key").sortWithinPartitions(
        "key"
    )
    get_shared_folder(points.sparkSession)
    train_df = partitioned_df.select(
        array_to_vector("vector").alias("features"), split_weights.alias("weight")
    ).checkpoint()

    def fit(run: int, max_iter: int) -> tuple[np.ndarray, float]:
        model = KMeans(
            k=count, seed=seed + run, weightCol="weight", maxIter=max_iter, tol=AT_REST
        ).fit(train_df)
        if model.summary.numIter == max_passes:
            log.warning(
                "A k-means start for %d centres was stopped after %d passes",
                count,
                max_passes,
            )
        return np.array(model.clusterCenters()), model.summary.trainingCost

    spark = points.sparkSession
    if num_partitions == 1 or max_passes <= 1:
        return Clustering.best_of(
            run_concurrently(
                spark, *(partial(fit, run, max_passes) for run in range(starts))
            )
        )

    # Each fit caches its own copy of the points, so limit concurrency to what is needed to keep the cores busy.
    init_jobs = [partial(fit, run, 1) for run in range(starts)]
    job_slices = block_slices(
        starts, ceil(2 * spark.sparkContext.defaultParallelism / num_partitions)
    )
    initial_centre_sets = [
        centres
        for job_slice in job_slices
        for centres, _ in run_concurrently(spark, *init_jobs[job_slice])
    ]
    return Clustering.best_of(
        _run_lloyd_iterations(points, initial_centre_sets, max_passes)
    )


def assign_clusters(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centre."""
    return (vectors @ centres.T - np.einsum("ij,ij->i", centres, centres) / 2).argmax(
        axis=1
    )


def _run_lloyd_iterations(
    points: DataFrame, initial_centre_sets: Sequence[np.ndarray], max_passes: int
) -> list[tuple[np.ndarray, float]]:
    """Run Lloyd's algorithm on each set of centres until convergence, and return the sets with their inertias.

    The initial sets have already had one iteration, which counts towards `max_passes`.
    """
    centre_sets = list(initial_centre_sets)
    active_runs = list(range(len(initial_centre_sets)))
    with cached_blocks(points) as blocks:
        for _ in range(max_passes - 1):
            sums_per_run = sum_blocks(
                blocks,
                partial(_cluster_sums, [centre_sets[run] for run in active_runs]),
            )
            for run, sums in zip(list(active_runs), sums_per_run):
                previous_centres, cluster_weights = centre_sets[run], sums[:, :1]
                centre_sets[run] = np.divide(
                    sums[:, 1:],
                    cluster_weights,
                    out=previous_centres.copy(),
                    where=cluster_weights > 0,
                )
                if (
                    np.linalg.norm(centre_sets[run] - previous_centres, axis=1).max()
                    <= AT_REST
                ):
                    active_runs.remove(run)
            if not active_runs:
                break
        else:
            log.warning(
                "%d k-means starts were stopped after %d passes",
                len(active_runs),
                max_passes,
            )
        return list(
            zip(
                centre_sets,
                map(float, sum_blocks(blocks, partial(_inertias, centre_sets))),
            )
        )


def _cluster_sums(
    centre_sets: Sequence[np.ndarray], vectors: np.ndarray, weights: np.ndarray
) -> list[np.ndarray]:
    """For each set, return one row per centre: the total weight of its assigned vectors, then their weighted sum."""
    weighted = np.column_stack([weights, vectors * weights[:, None]])
    return [
        np.eye(len(centres)).take(assign_clusters(vectors, centres), axis=0).T
        @ weighted
        for centres in centre_sets
    ]


def _inertias(
    centre_sets: Sequence[np.ndarray], vectors: np.ndarray, weights: np.ndarray
) -> list[np.ndarray]:
    return [
        weights
        @ ((vectors - centres[assign_clusters(vectors, centres)]) ** 2).sum(axis=1)
        for centres in centre_sets
    ]
