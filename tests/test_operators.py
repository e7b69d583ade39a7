"""Test the distributed operators against brute force, with size limits low enough to trigger every split."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from loomcast.operators.batches import (
    to_weighted_points,
    reduce_batches,
    sample_vectors,
)
from loomcast.operators.frames import create_small_df
from loomcast.operators.kmeans import deduplicate_points, fit_kmeans
from loomcast.operators.quantiles import (
    grouped_median,
    quantiles_from_counts,
    value_counts,
)
from loomcast.operators.sweep import silhouette_scores, sweep_kmeans
from loomcast.operators.tiles import JoinSide, apply_to_tiles
from loomcast.runtime import materialize
from tests import brute_force
from tests.support import assert_same_rows, collect_rows, collect_sorted_tuples

QUANTILES = {"least": 0.0, "q10": 0.1, "q50": 0.5, "q75": 0.75, "most": 1.0}


def make_blobs(num_points, dimension=12, num_clusters=8, spread=0.3, seed=0):
    rng = np.random.default_rng(seed)
    means = np.random.default_rng(99).normal(size=(num_clusters, dimension))
    return means[rng.integers(num_clusters, size=num_points)] + rng.normal(
        scale=spread, size=(num_points, dimension)
    )


def create_vector_table(spark, vectors):
    return materialize(
        create_small_df(spark, vectors.items(), "id bigint, vector array<double>")
    )


def create_weighted_points(spark, vectors, weights):
    return to_weighted_points(
        create_small_df(spark, zip(vectors, weights), "x array<double>, copies bigint"),
        "x",
        "copies",
        "x",
    )


def test_bucketed_quantiles_match_numpy(spark):
    rng = np.random.default_rng(0)
    groups = {
        "one": [4.0],
        "two": [-1.0, 1e300],
        "tied": [0.0, -0.0, *[5.0] * 40, 6.0],
        "one band": 1000 + rng.random(500) / 1e6,
        "wide": rng.standard_cauchy(999) ** 3,
    }
    rows = [
        (name, value) for name, values in groups.items() for value in (*values, None)
    ] + [("empty", None)]
    counts_df = value_counts(
        create_small_df(spark, rows, "name string, x double"), ["name"], "x"
    )
    expected = (
        {
            "name": name,
            **{
                column: float(np.quantile(values, probability))
                for column, probability in QUANTILES.items()
            },
        }
        for name, values in groups.items()
    )
    assert_same_rows(
        quantiles_from_counts(counts_df, ["name"], "x", QUANTILES), expected
    )


def test_weighted_medians_match_numpy_for_hot_and_regular_keys(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice([0, rng.randrange(40)]), rng.random(), rng.randint(1, 4))
        for _ in range(400)
    ]
    df = create_small_df(spark, rows, "key int, x double, copies bigint")
    expected = (
        {
            "key": key,
            "median": float(
                np.median(
                    [x for k, x, weight in rows if k == key for _ in range(weight)]
                )
            ),
        }
        for key in {row[0] for row in rows}
    )
    assert_same_rows(
        grouped_median(df, ["key"], "x", "median", "copies", hot_rows=6), expected
    )


def test_reduce_batches_merges_across_multiple_tree_levels(spark):
    total = reduce_batches(
        spark.range(9, numPartitions=12),
        lambda batch: sum(batch["id"].to_pylist()),
        int.__add__,
        fan_in=2,
    )
    assert total == 36
    assert reduce_batches(spark.range(0), len, max) is None


def test_sample_size_is_bounded_and_total_weight_is_preserved(spark):
    weights = [1500] + [1] * 2999
    points_df = create_weighted_points(spark, make_blobs(3000), weights)
    vectors, sample_weights = sample_vectors(points_df, 300, seed=1)
    assert 200 < len(vectors) < 600
    assert sample_weights.sum() == pytest.approx(sum(weights), rel=0.15)
    assert (sample_vectors(points_df.repartition(5), 300, seed=1)[0] == vectors).all()


def test_skewed_join_key_is_split_into_small_tiles_covering_all_pairs(spark):
    skewed_df = spark.range(900).withColumn(
        "region", F.when(F.col("id") < 600, 0).otherwise(F.col("id") % 30 + 1)
    )

    def count_tile_rows(left, right):
        return type(left).from_pydict({"probes": [len(left)], "stock": [len(right)]})

    join_sides = JoinSide(skewed_df, "id", 100), JoinSide(skewed_df, "id", 50)
    tile_sizes = collect_sorted_tuples(
        apply_to_tiles(
            *join_sides, ["region"], count_tile_rows, "probes bigint, stock bigint"
        )
    )
    assert (
        sum(left_count * right_count for left_count, right_count in tile_sizes)
        == 600 * 600 + 30 * 10 * 10
    )
    assert all(
        left_count < 150 and right_count < 75 for left_count, right_count in tile_sizes
    )


def test_kmeans_converges_on_thousands_of_weighted_points(spark):
    vectors = make_blobs(4500, spread=0.6)
    weights = np.arange(4500) % 5 + 1
    weights[0] = 6000
    points_df = deduplicate_points(create_weighted_points(spark, vectors, weights))
    clusterings = [
        fit_kmeans(points_df, 8),
        *sweep_kmeans(points_df, [3, 8], starts=4, tolerance=1e-18).values(),
    ]
    silhouettes = silhouette_scores(
        points_df, [clustering.centres for clustering in clusterings], probes=1200
    )
    for k, clustering, silhouette in zip((8, 3, 8), clusterings, silhouettes):
        distances = brute_force.pairwise_distances(vectors, clustering.centres)
        labels = distances.argmin(axis=1)
        means = [
            np.average(vectors[labels == n], axis=0, weights=weights[labels == n])
            for n in range(k)
        ]
        assert clustering.centres == pytest.approx(np.array(means))
        assert clustering.inertia == pytest.approx(weights @ distances.min(axis=1) ** 2)
        assert clustering.inertia <= 1.1 * brute_force.kmeans_inertia(
            vectors, weights, k
        )
        assert silhouette == pytest.approx(
            brute_force.silhouette(vectors, weights, labels), abs=0.02
        )


def test_kmeans_warns_at_iteration_limit_and_inertia_matches_centroids(spark, caplog):
    vectors = make_blobs(1500, spread=5.0)
    points_df = create_weighted_points(spark, vectors, [1] * 1500)
    clustering = sweep_kmeans(points_df, [6], max_passes=2)[6]
    assert clustering.inertia == pytest.approx(
        (brute_force.pairwise_distances(vectors, clustering.centres).min(1) ** 2).sum()
    )
    fit_kmeans(points_df, 6, starts=1, max_passes=2)
    assert caplog.text.count("stopped after 2 passes") == 2


def test_kmeans_caps_centroid_count_at_distinct_point_count(spark):
    points_df = deduplicate_points(
        create_weighted_points(spark, [[0.0], [-0.0], [2.0], [2.0]], [1, 1, 1, 5])
    )
    assert fit_kmeans(points_df, 5).centres.tolist() == [[0.0], [2.0]]
    assert len(fit_kmeans(points_df.limit(0), 5).centres) == 0


def collect_with_box_as_string(df):
    return [{**row, "box": str(tuple(row["box"].values()))} for row in collect_rows(df)]


def assert_peer_distributions_match(search, boxes_df, points_df, expected_peers):
    def summarize_peers(box, peers):
        row_counts, totals = zip(*peers.values())
        counts = {"box": str(box), "peer_rows": sum(row_counts), "peers": len(peers)}
        stats = {
            "min_total": min(totals),
            "max_total": max(totals),
            "mean_total": sum(totals) / len(totals),
        }
        return (
            counts
            | stats
            | {
                name: float(np.quantile(totals, probability))
                for name, probability in QUANTILES.items()
            }
        )

    expected = (
        summarize_peers(box, peers) for box, peers in expected_peers.items() if peers
    )
    assert_same_rows(
        collect_with_box_as_string(
            search.describe_peers(boxes_df, points_df, QUANTILES)
        ),
        expected,
    )
