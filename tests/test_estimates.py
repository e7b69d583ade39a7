"""Test fitted and approximate analyses against their invariants and error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from loomcast.features.photos import is_past
from loomcast.queries import looks, profiling
from tests import brute_force
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    read_rows,
    collect_rows,
    write_tables,
)

DATA_DIR_FIXTURES = ["awkward_dir", "sample_dir"]


@pytest.fixture(params=DATA_DIR_FIXTURES)
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def history(data_dir):
    return read_rows(data_dir, "weekly_history")


@pytest.fixture
def components(data_dir, history):
    project = brute_force.fit_pca_projection(history)
    vectors = brute_force.product_vectors(history, read_rows(data_dir, "new_products"))
    return {
        key: None if vector is None else project(vector)
        for key, vector in vectors.items()
    }


def test_pca_components_match_dense_decomposition(spark, data_dir, components):
    rows = collect_rows(looks.embedding_components(spark, data_dir))
    assert len(rows) == len(components)
    for row in rows:
        expected = components[row["origin"], row["id"]]
        expected = np.zeros(83) if expected is None else expected
        assert np.allclose(np.abs(row["components"]), np.abs(expected), atol=1e-7)
        assert (row["component_norm"], row["first_abs"]) == pytest.approx(
            (np.linalg.norm(expected), abs(expected[0]))
        )


def test_embedding_cluster_inertia_is_close_to_reference_kmeans(
    spark, data_dir, history, components
):
    rows = {
        (row["origin"], row["id"]): row
        for row in collect_rows(looks.embedding_clusters(spark, data_dir))
    }
    assert rows.keys() == components.keys()
    assignments_by_vector = defaultdict(set)
    for key, vector in components.items():
        assignments_by_vector[None if vector is None else vector.tobytes()].add(
            tuple(rows[key].values())[2:]
        )
    assert assignments_by_vector.pop(None) == {(False, -1, -1.0)}
    assert all(len(assignments) == 1 for assignments in assignments_by_vector.values())
    assert {
        cluster
        for assignments in assignments_by_vector.values()
        for _, cluster, _ in assignments
    } <= set(range(22))

    row_counts = Counter(
        ("history", row["id"])
        for row in history
        if components["history", row["id"]] is not None
    )
    points = np.array([components[key] for key in row_counts])
    weights = np.array(list(row_counts.values()))
    if len(points) > 1000:
        inertia = weights @ np.array([rows[key]["emb_dist"] for key in row_counts]) ** 2
        assert inertia <= 1.1 * brute_force.kmeans_inertia(points, weights, 22)


def test_embedding_clusters_are_independent_of_row_order_and_new_products(
    spark, sample_dir, tmp_path
):
    history = read_rows(sample_dir, "weekly_history")
    catalogue = read_rows(sample_dir, "new_products")
    modified_dir = write_tables(
        tmp_path, weekly_history=reversed(history), new_products=catalogue[:5]
    )
    assert_same_rows(
        *(
            looks.embedding_clusters(spark, input_dir).filter(is_past())
            for input_dir in (modified_dir, sample_dir)
        )
    )


def test_color_clusters_are_contiguous_code_ranges_with_low_inertia(spark, data_dir):
    rows = collect_rows(looks.color_clusters(spark, data_dir))
    history_colors = sorted(
        (row for row in rows if row["history_rows"]), key=lambda row: row["color_code"]
    )
    codes, weights, clusters = (
        np.array([r[column] for r in history_colors])
        for column in ("color_code", "history_rows", "color_cluster")
    )
    assert sorted(clusters) == list(clusters) and set(clusters) == set(
        range(min(15, len(codes)))
    )
    for row in rows:
        cluster_mask = clusters == row["color_cluster"]
        assert cluster_mask[row["color_code"]]
        assert row["centre"] == pytest.approx(
            np.average(codes[cluster_mask], weights=weights[cluster_mask])
        )
        assert row["color_cluster_dist"] == pytest.approx(
            abs(row["color_code"] - row["centre"])
        )
    inertia = sum(row["history_rows"] * row["color_cluster_dist"] ** 2 for row in rows)
    assert inertia <= 1.5 * brute_force.optimal_inertia_1d(codes, weights, 15) + 1e-9


def test_choose_cluster_count_reports_correct_inertia_and_silhouette(spark, data_dir):
    channel_exprs = ", ".join(
        f"trim(split_part(color_rgb, ',', {position}))" for position in (1, 2, 3)
    )
    rgb_rows = (
        connect_duckdb(data_dir)
        .sql(f"SELECT {channel_exprs} FROM weekly_history WHERE color_rgb IS NOT NULL")
        .fetchall()
    )
    color_counts = Counter(
        tuple(map(float, rgb))
        for rgb in rgb_rows
        if all(c.replace(".", "", 1).isdigit() for c in rgb)
    )
    raw_points = np.array(list(color_counts))
    weights = np.array(list(color_counts.values()))
    means, stddevs = (
        stat_fn(np.repeat(raw_points, weights, axis=0), axis=0)
        for stat_fn in (np.mean, np.std)
    )
    points = (raw_points - means) / stddevs

    rows = collect_rows(looks.choose_cluster_count(spark, data_dir))
    assert [row["k"] for row in rows] == list(range(2, min(20, len(color_counts)) + 1))
    assert [row for row in rows if row["is_best"]] == [
        max(rows, key=lambda row: row["silhouette"])
    ]
    for row in rows:
        distances = brute_force.pairwise_distances(
            points, (np.reshape(row["centres"], (row["k"], 3)) - means) / stddevs
        )
        assert row["points"] == weights.sum()
        assert row["inertia"] == pytest.approx(
            weights @ distances.min(axis=1) ** 2, abs=1e-6
        )
        assert (
            row["inertia"]
            <= 1.3 * brute_force.kmeans_inertia(points, weights, row["k"]) + 1e-6
        )
        assert row["silhouette"] == pytest.approx(
            brute_force.silhouette(points, weights, distances.argmin(1)), abs=0.02
        )


def test_choose_style_count_has_decreasing_inertia_and_best_k_above_two(
    spark, sample_dir
):
    rows = collect_rows(looks.choose_style_count(spark, sample_dir))
    assert [row["inertia"] for row in rows] == sorted(
        (row["inertia"] for row in rows), reverse=True
    )
    assert [row["k"] > 2 for row in rows if row["is_best"]] == [True]


def test_approximate_nearest_neighbors_have_high_recall(spark, data_dir, history):
    vectors = {
        key: vector
        for (_, key), vector in brute_force.product_vectors(history, []).items()
    }
    exact_neighbors = list(brute_force.nearest_neighbors(vectors))
    tenth_best_similarity = {row["id"]: row["similarity"] for row in exact_neighbors}
    rows = collect_rows(looks.similar_products_approx(spark, data_dir))
    assert len(rows) == len(exact_neighbors)
    assert sum(
        row["similarity"] >= tenth_best_similarity[row["id"]] - 1e-6 for row in rows
    ) >= 0.9 * len(rows)


def test_approximate_quantiles_are_within_rank_error_bound(spark, data_dir, history):
    totals = Counter()
    for row in history:
        row["weekly_sales"] = max(row["weekly_sales"], 0.0)
        totals[row["id"]] += row["weekly_sales"]
    rows = collect_rows(profiling.feature_quantiles_approx(spark, data_dir))
    assert len(rows) == 6 * 7
    for row in rows:
        raw_values = (
            totals.values()
            if row["feature"] == "product_total"
            else (history_row[row["feature"]] for history_row in history)
        )
        values = np.sort([value for value in raw_values if value is not None])
        ranks = np.flatnonzero(values == row["estimate"]) + 1
        assert row["value_count"] == len(values)
        assert (
            np.abs(ranks - len(values) * row["pct"] / 100).min()
            <= 0.001 * len(values) + 1
        )


def test_approximate_distinct_product_counts_are_within_tolerance(
    spark, data_dir, history
):
    ids_by_group = defaultdict(list)
    for row in history:
        for season in (str(row["id_season"]), "all"):
            ids_by_group[row["family"], season].append(row["id"])
    rows = collect_rows(profiling.popularity_approx(spark, data_dir))
    assert len(rows) == len(ids_by_group)
    for row in rows:
        group_ids = ids_by_group[row["family"], row["season"]]
        assert row["row_count"] == len(group_ids)
        assert row["products_estimate"] == pytest.approx(
            len(set(group_ids)), rel=0.05, abs=2
        )
