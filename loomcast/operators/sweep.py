"""Compare cluster counts by fitting k-means for all of them in shared passes and computing silhouette scores.

Ten runs for each of twenty cluster counts would take 200 Spark ML fits with dozens of passes each. Here, a single
pass over the points updates every run that has not yet converged.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from loomcast.operators.batches import (
    cached_blocks,
    block_slices,
    sample_vectors,
    sum_blocks,
)
from loomcast.operators.kmeans import (
    AT_REST,
    MAX_PASSES,
    STARTS,
    Clustering,
    assign_clusters,
)
from loomcast.runtime import log
from loomcast.settings import SEED

# A run has converged once updating its centres would reduce the inertia by less than this fraction.
TOLERANCE = 1e-4

SILHOUETTE_SAMPLE_SIZE = 16_384

# Each task holds a sum per sampled point and cluster across all counts, so the sample is processed in batches.
_SAMPLES_PER_PASS = 2048

# Initial centres are chosen from this many sampled points per centre.
_CANDIDATES_PER_CENTRE = 64

# Column indices of the cluster statistics: total weight, sum of squared distances and sum of offsets from the centre.
_WEIGHT, _SQUARES, _OFFSETS = 0, 1, slice(2, None)


def sweep_kmeans(
    points: DataFrame,
    cluster_counts: Sequence[int],
    starts: int = STARTS,
    seed: int = SEED,
    tolerance: float = TOLERANCE,
    max_passes: int = MAX_PASSES,
    to_beat: float = np.inf,
) -> dict[int, Clustering]:
    """Return the best clustering of `deduplicate_points` output for each cluster count.

    No count may exceed the number of points. A run stops early unless its first update brings its inertia below
    `to_beat`.
    """
    candidates, weights = sample_vectors(
        points, _CANDIDATES_PER_CENTRE * max(cluster_counts), seed
    )
    runs = list(product(cluster_counts, range(starts)))
    active_runs = {
        run: _greedy_kmeans_plus_plus(
            candidates, weights, run[0], np.random.default_rng([seed, *run])
        )
        for run in runs
    }
    results = {}
    with cached_blocks(points) as blocks:
        for _ in range(max_passes):
            stats_per_run = sum_blocks(
                blocks, partial(_block_cluster_stats, list(active_runs.values()))
            )
            for run, stats in zip(list(active_runs), stats_per_run):
                centres, inertia = results[run] = active_runs.pop(run), float(
                    stats[:, _SQUARES].sum()
                )
                cluster_weights = stats[:, _WEIGHT]
                shifts = (
                    stats[:, _OFFSETS]
                    / np.where(cluster_weights > 0, cluster_weights, 1)[:, None]
                )
                improvement = cluster_weights @ np.einsum("ij,ij->i", shifts, shifts)
                if (
                    improvement > tolerance * inertia
                    and inertia - improvement < to_beat
                ):
                    active_runs[run] = centres + shifts
            if not active_runs:
                break
        else:
            log.warning(
                "%d k-means starts were stopped after %d passes",
                len(active_runs),
                max_passes,
            )
    return {
        k: Clustering.best_of([results[k, start] for start in range(starts)])
        for k in cluster_counts
    }


def refine_with_greedy_init(points: DataFrame, baseline: Clustering) -> Clustering:
    """Return `baseline`, or a greedy k-means++ run that has lower inertia from its first update onwards.

    Spark ML's random initialization can give results that are 20% worse when clusters have few points.
    """
    if not baseline.inertia:
        return baseline
    k = len(baseline.centres)
    candidate = sweep_kmeans(
        points, [k], tolerance=AT_REST**2, to_beat=baseline.inertia
    )[k]
    return (
        candidate
        if candidate.inertia < baseline.inertia * (1 - TOLERANCE)
        else baseline
    )


def silhouette_scores(
    points: DataFrame,
    centre_sets: Sequence[np.ndarray],
    probes: int = SILHOUETTE_SAMPLE_SIZE,
    seed: int = SEED,
) -> list[float]:
    """Estimate the mean Euclidean silhouette score for each set of centres, treating weights as point counts.

    The exact score requires all pairwise distances. Instead, about `probes` points are sampled once for all sets and
    scored exactly against all points. The standard error is about 0.2 / sqrt(`probes`).
    """
    sample, sample_weights = sample_vectors(points, probes, seed + 1)
    with cached_blocks(points) as blocks:
        batch_slices = block_slices(len(sample), _SAMPLES_PER_PASS)
        batch_results = [
            sum_blocks(
                blocks, partial(_distance_sums, sample[batch_slice], centre_sets)
            )
            for batch_slice in batch_slices
        ]
    all_sums = np.vstack([sums for sums, _ in batch_results])
    all_sizes = batch_results[0][1]
    split_indices = np.cumsum([len(centres) for centres in centre_sets])[:-1]
    mean_scores = []
    for centres, sums, sizes in zip(
        centre_sets,
        np.hsplit(all_sums, split_indices),
        np.split(all_sizes, split_indices),
    ):
        labels = assign_clusters(sample, centres)
        is_assigned = np.eye(len(centres), dtype=bool)[labels]
        with np.errstate(divide="ignore", invalid="ignore"):
            intra_dist = sums[is_assigned] / (sizes[labels] - 1)
            inter_dist = np.where(is_assigned | (sizes == 0), np.inf, sums / sizes).min(
                axis=1
            )
            scores = np.nan_to_num(
                (inter_dist - intra_dist) / np.maximum(inter_dist, intra_dist)
            )
        mean_scores.append(
            float(
                np.average(
                    np.where(sizes[labels] > 1, scores, 0.0), weights=sample_weights
                )
            )
        )
    return mean_scores


def _distance_sums(
    probes: np.ndarray,
    centre_sets: Sequence[np.ndarray],
    vectors: np.ndarray,
    weights: np.ndarray,
) -> list[np.ndarray]:
    """Return each sampled point's weighted distance sum to every cluster of every set, and the cluster weights."""
    membership = (
        np.hstack([np.eye(len(c))[assign_clusters(vectors, c)] for c in centre_sets])
        * weights[:, None]
    )
    sums = np.empty((len(probes), membership.shape[1]))
    for block in block_slices(len(probes)):
        sq_dist = _squared_distances(probes[block], vectors)
        sums[block] = np.sqrt(sq_dist, out=sq_dist) @ membership
    return [sums, membership.sum(axis=0)]


def _greedy_kmeans_plus_plus(
    vectors: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose `k` initial centres, each the best of a few candidates sampled by weighted squared distance."""
    centre_ids = [rng.choice(len(vectors), p=weights / weights.sum())]
    closest_sq_dist = _squared_distances(vectors[centre_ids], vectors)[0]
    while len(centre_ids) < k:
        sampling_weights = np.maximum(closest_sq_dist * weights, np.finfo(float).tiny)
        sampling_weights[centre_ids] = 0
        candidate_ids = rng.choice(
            len(vectors),
            size=2 + int(np.log(k)),
            p=sampling_weights / sampling_weights.sum(),
        )
        candidate_sq_dist = np.minimum(
            closest_sq_dist, _squared_distances(vectors[candidate_ids], vectors)
        )
        best_candidate = (candidate_sq_dist @ weights).argmin()
        centre_ids.append(candidate_ids[best_candidate])
        closest_sq_dist = candidate_sq_dist[best_candidate]
    return vectors[centre_ids]


def _block_cluster_stats(
    centre_sets: Sequence[np.ndarray], vectors: np.ndarray, weights: np.ndarray
) -> list[np.ndarray]:
    return [_cluster_stats(vectors, weights, centres) for centres in centre_sets]


def _cluster_stats(
    vectors: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return one row of statistics per centre, aggregated over the vectors assigned to it."""
    labels = assign_clusters(vectors, centres)
    offsets = vectors - centres[labels]
    membership = np.zeros((len(centres), len(vectors)))
    membership[labels, np.arange(len(vectors))] = weights
    sq_dist = np.einsum("ij,ij->i", offsets, offsets)
    return np.column_stack(
        [membership.sum(axis=1), membership @ sq_dist, membership @ offsets]
    )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    sq_dist = left @ (-2 * right.T)
    sq_dist += np.einsum("ij,ij->i", left, left)[:, None]
    sq_dist += np.einsum("ij,ij->i", right, right)
    return np.maximum(sq_dist, 0, out=sq_dist)
