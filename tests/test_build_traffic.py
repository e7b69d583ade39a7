"""Test which photo embedding data the feature build computes and materializes."""

import json

import numpy as np
from loomcast.features.photos import get_first_vectors_from_stored, materialize_photos
from loomcast.queries.folder import DataFolder
from loomcast.settings import EMBEDDING_SIZE
from tests.support import make_week_row, write_tables

STYLE_EMBEDDINGS = (
    np.random.default_rng(0).normal(size=(4, EMBEDDING_SIZE)).round(4).tolist()
)


def create_synthetic_history(spark, data_dir, records):
    """Create a synthetic history table with one row per (product ID, week, vector) record."""
    rows = [
        make_week_row(product_id, week, 5.0, image_embedding=json.dumps(vector))
        for product_id, week, vector in records
    ]
    return DataFolder(spark, write_tables(data_dir, weekly_history=rows)).history


def test_full_embedding_strings_are_stored_only_to_break_prefix_ties(spark, tmp_path):
    same_prefix_vectors = [
        [*STYLE_EMBEDDINGS[0][:-1], last_value] for last_value in (2.0, 10.0, 3.0)
    ]
    vectors_by_id = {
        1: same_prefix_vectors,
        2: STYLE_EMBEDDINGS[1:3],
        3: STYLE_EMBEDDINGS[3:],
    }
    photos_df = materialize_photos(
        create_synthetic_history(
            spark,
            tmp_path,
            [
                (key, 20, vector)
                for key in vectors_by_id
                for vector in vectors_by_id[key]
            ],
        )
    )
    assert sorted(
        row.id for row in photos_df.collect() if len(row.image_embedding) > 100
    ) == [1, 1, 1]
    first_vectors = dict(
        get_first_vectors_from_stored(photos_df).select("id", "vector").collect()
    )
    assert photos_df.count() == 6 and first_vectors == {
        key: min(vectors, key=json.dumps) for key, vectors in vectors_by_id.items()
    }
