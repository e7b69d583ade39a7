"""Tests for silhouette scores when the sample points exceed the batch size of a single pass."""

import numpy as np
import pytest
from pyspark import RDD

from loomcast.operators.sweep import silhouette_scores
from tests import brute_force
from tests.test_operators import make_blobs, create_weighted_points


def test_silhouette_scores_all_sample_points_in_batches(spark, monkeypatch):
    vectors = make_blobs(2500)
    weights = np.arange(2500) % 3 + 1
    batch_results = []
    original_tree_aggregate = RDD.treeAggregate

    def spy_tree_aggregate(*args, **kwargs):
        batch_results.append(original_tree_aggregate(*args, **kwargs))
        return batch_results[-1]

    monkeypatch.setattr(RDD, "treeAggregate", spy_tree_aggregate)
    (score,) = silhouette_scores(
        create_weighted_points(spark, vectors, weights), [vectors[:5]]
    )
    labels = brute_force.pairwise_distances(vectors, vectors[:5]).argmin(axis=1)
    assert score == pytest.approx(brute_force.silhouette(vectors, weights, labels))
    assert [len(sums) for sums, _ in batch_results] == [2048, 452]
