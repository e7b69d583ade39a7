"""Style clustering of product photo embeddings, using predefined or learned centroids."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomcast.errors import InputError
from loomcast.features.cleaning import deduplicate_products
from loomcast.features.panel import roll_up, sales_totals
from loomcast.features.photos import (
    PHOTO_KEY_COLUMNS,
    deduplicate_photos,
    get_weighted_vectors,
    with_photo_columns,
)
from loomcast.functions.text import parse_embedding
from loomcast.functions.vectors import nearest_centroid, to_matrix
from loomcast.operators.frames import create_small_df
from loomcast.operators.kmeans import deduplicate_points, fit_kmeans
from loomcast.operators.projection import Projection, fit_projection
from loomcast.operators.sweep import (
    SILHOUETTE_SAMPLE_SIZE,
    refine_with_greedy_init,
    silhouette_scores,
    sweep_kmeans,
)
from loomcast.runtime import materialize, ensure_parallelism
from loomcast.settings import NUM_PCA_COMPONENTS, EMBEDDING_SIZE, NUM_STYLE_CLUSTERS

# Anchors are a curated list that every task holds in memory (64 MB at this limit).
MAX_ANCHORS = 65_536

CLUSTER_COUNTS = range(2, 21)


@dataclass(frozen=True)
class Styles:
    """Cluster centroids (`centres`) and their ids (`numbers`), which default to the centroid indices."""

    centres: np.ndarray
    numbers: Sequence[int] | None = None

    @classmethod
    def from_anchors(cls, anchors: DataFrame) -> Styles:
        """Build clusters with the anchor embeddings as centroids. Distance ties go to the smallest `anchor_id`."""
        anchor_table = anchors.orderBy("anchor_id").limit(MAX_ANCHORS + 1).toArrow()
        if len(anchor_table) > MAX_ANCHORS:
            raise InputError(
                f"More than {MAX_ANCHORS} style anchors; is this the right table?"
            )
        return cls(
            to_matrix(anchor_table["anchor_vector"], EMBEDDING_SIZE),
            anchor_table["anchor_id"].to_pylist(),
        )

    @classmethod
    def learn(
        cls,
        points: DataFrame,
        num_clusters: int = NUM_STYLE_CLUSTERS,
        is_materialized: bool = False,
    ) -> Styles:
        """Fit k-means on the output of `to_weighted_points`, materializing it first unless `is_materialized`."""
        points = deduplicate_points(points, is_materialized)
        return cls(
            refine_with_greedy_init(points, fit_kmeans(points, num_clusters)).centres
        )

    def columns(self, vector: Column | str = "vector") -> dict[str, Column]:
        """Return the `emb_cluster` and `emb_dist` expressions. Both are -1 for a null vector."""
        return dict(
            zip(
                ("emb_cluster", "emb_dist"),
                nearest_centroid(vector, self.centres, self.numbers),
            )
        )

    def of_photos(self, photos: DataFrame) -> DataFrame:
        """Assign each photo to a style cluster and materialize the result."""
        return materialize(
            photos.withColumns(self.columns()).select(
                *PHOTO_KEY_COLUMNS, "emb_cluster", "emb_dist"
            )
        )

    def of_history(self, history: DataFrame) -> DataFrame:
        """Replace each history row's embedding string with its style cluster assignment."""
        return with_photo_columns(history, self.of_photos(deduplicate_photos(history)))

    def sales_totals(self, history: DataFrame, *keys: str) -> DataFrame:
        """Aggregate sales by style cluster and `keys`. Pre-aggregates before assigning clusters, so one scan suffices."""
        photo_totals = sales_totals(history, "image_embedding", *keys)
        return roll_up(
            photo_totals.withColumns(self.columns(parse_embedding())),
            "emb_cluster",
            *keys,
        )

    def of_catalogue(self, catalogue: DataFrame) -> DataFrame:
        """Deduplicate catalogue products and replace each embedding string with its style cluster assignment."""
        return (
            deduplicate_products(catalogue)
            .withColumns(self.columns(parse_embedding()))
            .drop("image_embedding")
        )


def fit_embedding_projection(
    photos: DataFrame, num_components: int = NUM_PCA_COMPONENTS
) -> Projection:
    """Fit standardization and PCA on materialized photos, giving more weight to products with longer histories."""
    return fit_projection(get_weighted_vectors(photos), EMBEDDING_SIZE, num_components)


def compare_cluster_counts(
    points: DataFrame,
    k_values: Sequence[int] = CLUSTER_COUNTS,
    scale: bool = True,
    sample_size: int = SILHOUETTE_SAMPLE_SIZE,
) -> DataFrame:
    """Run k-means on the output of `to_weighted_points` for each k and flag the highest silhouette score.

    Each dimension is standardized before computing distances unless `scale` is False, as it should be for principal
    components. Centroids are returned as a flattened array in the original units. Silhouette scores are averaged over
    about `sample_size` points, so they are exact when there are at most that many distinct points.
    """
    schema = "k int, points bigint, centres array<double>, inertia double, silhouette double, is_best boolean"
    points = deduplicate_points(points)
    num_distinct, total_weight, dim = points.agg(
        F.count("*"), F.sum("weight"), F.max(F.array_size("vector"))
    ).first()
    k_values = [k for k in sorted(k_values) if k <= num_distinct]
    if not k_values:
        return create_small_df(points.sparkSession, [], schema)
    means, stddevs = np.zeros(dim), np.ones(dim)
    if scale:
        scaler = fit_projection(points, dim, dim)
        means, stddevs = scaler.means, scaler.deviations
        points = points.withColumn("vector", scaler.scaled("vector"))
    points = materialize(ensure_parallelism(points))
    models = sweep_kmeans(points, k_values)
    scores = dict(
        zip(
            k_values,
            silhouette_scores(
                points, [models[k].centres for k in k_values], sample_size
            ),
        )
    )
    best_k = max(k_values, key=scores.get)
    rows = (
        (
            k,
            total_weight,
            (models[k].centres * stddevs + means).ravel(),
            models[k].inertia,
            scores[k],
            k == best_k,
        )
        for k in k_values
    )
    return create_small_df(points.sparkSession, rows, schema)
