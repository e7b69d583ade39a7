"""Vector operations on `array<double>` columns.

Spark has no matrix multiplication and interprets array lambdas element by element, so vector arithmetic runs in
Arrow UDFs. These use `einsum`, which unlike BLAS gives bitwise-identical results regardless of a row's position in
its batch, so equal vectors always produce equal results.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from loomcast.functions.numbers import ColumnOrName
from loomcast.settings import NO_CLUSTER


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int = -1) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per non-null vector. Pass `dim` if there may be none."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors) - vectors.null_count, dim)
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, dim = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * dim, matrix.ravel()
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, avoiding overflow and underflow when squaring. All-zero rows are left unchanged."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    return (
        scaled / np.maximum(np.sqrt(np.einsum("ij,ij->i", scaled, scaled)), 1)[:, None]
    )


def _restore_nulls(source: pa.Array, results: pa.Array) -> pa.Array:
    """Align `results` (one per non-null element of `source`) with `source`, reinserting its nulls."""
    valid_mask = source.is_valid().to_numpy(zero_copy_only=False)
    return results.take(pa.array(np.cumsum(valid_mask) - 1, mask=~valid_mask))


def vector_literal(values: Sequence[float]) -> Column:
    return F.lit(np.asarray(values, dtype=np.float64))


def is_non_zero(vector: ColumnOrName) -> Column:
    return (
        (F.get(vector, 0) != 0) | (F.array_min(vector) < 0) | (F.array_max(vector) > 0)
    )


def length(vector: ColumnOrName) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def _map_vectors(
    vector: ColumnOrName, dim: int, transform: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Apply a row-wise matrix function to vectors of dimension `dim`, preserving nulls."""

    @F.arrow_udf("array<double>")
    def map_vectors(vectors: pa.Array) -> pa.Array:
        return _restore_nulls(
            vectors, to_list_array(transform(to_matrix(vectors, dim)))
        )

    return map_vectors(vector)


def standardize_vector(
    vector: ColumnOrName, means: np.ndarray, stddevs: np.ndarray
) -> Column:
    return _map_vectors(vector, len(means), lambda rows: (rows - means) / stddevs)


def project_vector(
    vector: ColumnOrName, origin: np.ndarray, axes: np.ndarray
) -> Column:
    """Return the dot product of `vector - origin` with each row of `axes`."""
    return _map_vectors(
        vector, len(origin), lambda rows: np.einsum("ij,kj->ik", rows - origin, axes)
    )


def cosine_similarities(vector: ColumnOrName, references: np.ndarray) -> list[Column]:
    """Return the cosine similarity to each row of `references`, or 0 where either vector is null, empty or all zero."""
    if not references.size:
        return [F.lit(0.0)] * len(references)
    similarities = _map_vectors(
        vector,
        references.shape[1],
        lambda rows: np.einsum(
            "ij,kj->ik", normalize_rows(rows), normalize_rows(references)
        ),
    )
    return [
        F.coalesce(F.get(similarities, i), F.lit(0.0)) for i in range(len(references))
    ]


def nearest_centroid(
    vector: ColumnOrName, centroids: np.ndarray, labels: Sequence[int] | None = None
) -> tuple[Column, Column]:
    """Return the label of the nearest centroid and the Euclidean distance to it. Both are -1 for a null vector.

    Ties go to the centroid with the lowest index. Labels default to the centroid indices.
    """
    default_label = F.lit(NO_CLUSTER).cast("bigint")
    default_distance = F.lit(float(NO_CLUSTER))
    if not len(centroids):
        return default_label, default_distance
    labels = np.asarray(
        range(len(centroids)) if labels is None else labels, dtype=np.int64
    )

    @F.arrow_udf("struct<label: bigint, distance: double>")
    def nearest(vectors: pa.Array) -> pa.Array:
        points = to_matrix(vectors, centroids.shape[1])
        best_labels = np.full(len(points), labels[0])
        min_sq_dists = np.full(len(points), np.inf)
        diffs = np.empty_like(points)
        for label, centroid in zip(labels, centroids):
            np.subtract(points, centroid, out=diffs)
            sq_dists = np.einsum("ij,ij->i", diffs, diffs)
            best_labels[sq_dists < min_sq_dists] = label
            np.minimum(min_sq_dists, sq_dists, out=min_sq_dists)
        return _restore_nulls(
            vectors,
            pa.StructArray.from_arrays(
                [best_labels, np.sqrt(min_sq_dists)], ["label", "distance"]
            ),
        )

    assignment = nearest(vector)
    return F.coalesce(assignment["label"], default_label), F.coalesce(
        assignment["distance"], default_distance
    )
