"""Brute-force, single-machine reference implementations of the library's distributed algorithms."""

import json
from collections import defaultdict

import numpy as np

from loomcast.settings import NUM_PCA_COMPONENTS, EMBEDDING_SIZE


def parsed(text):
    try:
        values = json.loads(text)
    except (TypeError, ValueError):
        return None
    if len(values) != EMBEDDING_SIZE or any(
        type(value) not in (int, float) for value in values
    ):
        return None
    return np.array(values, dtype=float) if np.isfinite(values).all() else None


def row_vectors(history):
    vectors_by_text = {
        text: parsed(text) for text in {row["image_embedding"] for row in history}
    }
    return [vectors_by_text[row["image_embedding"]] for row in history]


def product_vectors(history, catalogue):
    def sort_key(pair):
        return [
            pair[0][name] or 0 for name in ("id_season", "iso_year", "num_week_iso")
        ], pair[0]["image_embedding"]

    valid_pairs = [
        pair for pair in zip(history, row_vectors(history)) if pair[1] is not None
    ]
    vectors = {("history", row["id"]): None for row in history}
    vectors.update(
        {
            ("history", row["id"]): vector
            for row, vector in sorted(valid_pairs, key=sort_key, reverse=True)
        }
    )
    return vectors | {
        ("new", row["id"]): parsed(row["image_embedding"]) for row in catalogue
    }


def fit_pca_projection(history):
    """Fit PCA on the standardised embeddings of the history rows and return the projection function."""
    matrix = np.array([vector for vector in row_vectors(history) if vector is not None])
    means = matrix.mean(axis=0)
    stddevs = np.where(np.ptp(matrix, axis=0) > 0, matrix.std(axis=0), 1)
    components = np.linalg.svd((matrix - means) / stddevs, full_matrices=False)[2][
        :NUM_PCA_COMPONENTS
    ]
    return lambda vectors: (vectors - means) / stddevs @ components.T


def nearest_neighbors(candidates, queries=None, k=10):
    def normalize(vectors):
        return {
            key: np.array(v) / np.linalg.norm(v)
            for key, v in vectors.items()
            if v is not None and np.any(v)
        }

    unit_candidates = normalize(candidates)
    ids = np.array(list(unit_candidates))
    matrix = np.array(list(unit_candidates.values()))
    for query_id, query in (
        normalize(candidates if queries is None else queries).items()
        if unit_candidates
        else ()
    ):
        similarities = matrix @ query
        ranked = [
            idx
            for idx in np.lexsort((ids, -similarities.round(9)))
            if queries or ids[idx] != query_id
        ]
        for rank, idx in enumerate(ranked[:k], start=1):
            similarity = float(similarities[idx])
            yield {
                "id": query_id,
                "neighbor_rank": rank,
                "neighbor_id": int(ids[idx]),
                "similarity": similarity,
            }


def pairwise_distances(left, right):
    return np.sqrt(
        np.maximum(
            (left**2).sum(1)[:, None] + (right**2).sum(1) - 2 * left @ right.T, 0
        )
    )


def kmeans_inertia(points, weights, num_clusters, num_restarts=10):
    rng = np.random.default_rng(1)
    best_inertia = np.inf
    for _ in range(num_restarts):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < num_clusters:
            sampling_weights = (
                pairwise_distances(points, centroids).min(1) ** 2 * weights
            )
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(
                            len(points), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
        for _ in range(40):
            membership = (
                np.eye(len(centroids))[
                    pairwise_distances(points, centroids).argmin(1)
                ].T
                * weights
            )
            membership = membership[membership.any(1)]
            centroids = membership @ points / membership.sum(1)[:, None]
        best_inertia = min(
            best_inertia, weights @ pairwise_distances(points, centroids).min(1) ** 2
        )
    return best_inertia


def optimal_inertia_1d(values, weights, num_clusters):
    def segment_cost(start, end):
        mean = np.average(values[start:end], weights=weights[start:end])
        return weights[start:end] @ (values[start:end] - mean) ** 2

    ends = range(1, len(values) + 1)
    costs = {
        (start, end): segment_cost(start, end) for end in ends for start in range(end)
    }
    min_costs = [0.0] + [np.inf] * len(values)
    for _ in range(num_clusters):
        min_costs = [0.0] + [
            min(min_costs[start] + costs[start, end] for start in range(end))
            for end in ends
        ]
    return min_costs[-1]


def silhouette(points, weights, labels):
    membership = np.eye(labels.max() + 1)[labels]
    distance_sums = pairwise_distances(points, points) @ (membership * weights[:, None])
    sizes = weights @ membership
    within = (distance_sums * membership).sum(1) / np.maximum(sizes[labels] - 1, 1)
    between = np.where(membership > 0, np.inf, distance_sums / sizes).min(1)
    return np.average(
        np.where(
            sizes[labels] > 1, (between - within) / np.maximum(between, within), 0
        ),
        weights=weights,
    )


def peer_totals(query, points, lower_factor, upper_factor):
    """Return the row count and total sales of each peer matching a (group, price, num_stores) range query."""
    group, *centres = query
    totals = defaultdict(lambda: np.zeros(2))
    for peer_id, peer_group, *values, row_count, sales in points:
        in_range = (
            c is None or (v is not None and c * lower_factor <= v <= c * upper_factor)
            for c, v in zip(centres, values)
        )
        if group in (None, peer_group) and all(in_range):
            totals[peer_id] += row_count, sales
    return {
        peer_id: (int(row_count), float(total))
        for peer_id, (row_count, total) in totals.items()
    }
