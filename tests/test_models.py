"""Test the sales models: held-out accuracy, early stopping, persistence and forecasts."""

import random
from dataclasses import replace

import numpy as np
import pytest
from loomcast.features import matrix
from loomcast.features.cleaning import fit_fill_values
from loomcast.operators.frames import create_small_df
from loomcast.queries.folder import DataFolder
from loomcast.runtime import materialize
from tests.support import (
    make_product_row,
    collect_sorted_tuples,
    make_week_row,
    write_tables,
)


def expected_quantity(row, factor=1.09):
    return max(
        round(max(row["raw_total"] * factor, 0)), int(row.get("positive_weeks", 0) > 0)
    )


@pytest.fixture(scope="module")
def learnable_dir(tmp_path_factory):
    """Write synthetic tables in which sales increase with store count and decay with product age."""
    rng, history = random.Random(0), []
    for product_id in range(240):
        num_stores = rng.randrange(1200)
        attributes = {
            "id_season": 86 + product_id % 4,
            "num_stores": num_stores,
            "fabric": rng.choice([None, "", "wool"]),
        }
        attributes.update(
            price=rng.choice([None, 10.0, 20.0]),
            family=rng.choice(["Tees", f"Rare {product_id}"]),
        )
        history += [
            make_week_row(
                product_id,
                20 + age,
                num_stores / (5 + age) + rng.gauss(0, 5),
                **attributes,
            )
            for age in range(6)
        ]
    catalogue = [
        make_product_row(
            product_id, num_stores=product_id // 2 * 100, life_cycle_length=4
        )
        for product_id in range(24)
    ]
    catalogue += [
        make_product_row(2**40, family="Unseen", fabric="hemp", num_stores=-5)
    ] * 2
    data_dir = tmp_path_factory.mktemp("learnable")
    return write_tables(
        data_dir, weekly_history=history + history[:50], new_products=catalogue
    )


@pytest.fixture(scope="module")
def rows(spark, learnable_dir):
    history_df = DataFolder(spark, learnable_dir).history
    return materialize(
        matrix.build_base_history(history_df, fit_fill_values(history_df))
    )


def test_align_features_fills_missing_columns_with_defaults(spark):
    feature_types = {
        "price": "double",
        "fabric": "string",
        "emb_cluster": "bigint",
        "num_sizes_bin": "string",
    }
    history_df = create_small_df(
        spark, [["7"], ["3"], ["7"], ["3"], ["1"]], "num_sizes_bin string"
    )
    aligned_df = matrix.align_features(
        spark.range(1),
        feature_types,
        lambda name: matrix.get_most_frequent_value(history_df, name),
    )
    assert collect_sorted_tuples(aligned_df, *feature_types) == [
        (0.0, "MISSING", -1, "3")
    ]
