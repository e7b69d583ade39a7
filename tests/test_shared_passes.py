"""Tests for k-means on inputs that exceed the per-task point limit."""

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans

from loomcast.operators import kmeans
from tests.test_operators import make_blobs, create_weighted_points


def test_restarts_in_shared_passes_converge_to_same_result_as_separate_fits(
    spark, monkeypatch
):
    points = kmeans.deduplicate_points(
        create_weighted_points(
            spark, make_blobs(1500, spread=1.0), np.arange(1500) % 5 + 1
        )
    )
    fit_calls, original_fit = [], KMeans.fit
    monkeypatch.setattr(kmeans, "_POINTS_PER_TASK", 600)
    monkeypatch.setattr(
        KMeans,
        "fit",
        lambda estimator, df: fit_calls.append((estimator, df))
        or original_fit(estimator, df),
    )
    actual = kmeans.fit_kmeans(points, 6, starts=2)
    assert [estimator.getMaxIter() for estimator, _ in fit_calls] == [1, 1]

    models = [
        original_fit(estimator.setMaxIter(kmeans.MAX_PASSES), df)
        for estimator, df in fit_calls
    ]
    expected = kmeans.Clustering.best_of(
        [(np.array(m.clusterCenters()), m.summary.trainingCost) for m in models]
    )
    assert actual.centres == pytest.approx(
        expected.centres
    ) and actual.inertia == pytest.approx(expected.inertia)
