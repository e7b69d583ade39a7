"""Test the toxicity classifier with hand-computed features and held-out accuracy. All insults are made up."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loomcast.llm import queries
from loomcast.llm.toxicity import ToxicityModel, fit_toxicity
from loomcast.llm.toxicity_features import FEATURES, Lexicon, features
from loomcast.operators.frames import create_small_df
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    random_words,
    assert_rows_equal,
)
from tests.support import read_rows

LABEL_SCHEMA = "doc_id long, toxic int"


def example(index):
    """Generate a text. Every fourth one contains made-up insults, some of which are inflections of the same stem."""
    insults = [
        "blorg",
        f"zonkle{'abcdefghijklmnopqrstuvwxyz'[index % 26] * (1 + index % 5)}",
    ]
    return " ".join(
        random_words(index, 20 + index % 50, 40)
        + [insults[index % 8 // 4]] * 2 * (index % 4 == 0)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, example(n)) for n in range(400)] + edge_case_rows()
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (777, 1),
        (9001, 0),
        (2, 9),
    ]
    return fit_toxicity(
        create_documents_df(spark, rows),
        create_small_df(spark, labels, LABEL_SCHEMA),
        max_examples=350,
        trees=5,
    )


def test_features_match_hand_computed_values():
    lexicon = Lexicon(pa.array(["blorg", "zonk-"]), np.array([1.0, 0.5]))
    texts = ["You BL0RG! a b c d e f zonkers, b.l.o.r.g", "", "a you", "blorg"]
    feature_rows = [
        dict(zip(FEATURES, row)) for row in features(pa.array(texts), lexicon)
    ]
    expected = {
        **{"word_hits": 2, "word_density": 0.2, "word_strongest": 1},
        **{"stem4_hits": 0.5, "stem4_density": 0.05, "stem4_strongest": 0.5},
        **{"second_person_rate": 0.1, "second_person_proximity": 1 / 3},
        **{
            "capitals_rate": 0.1,
            "exclamation_rate": 0.1,
            "punctuation_rate": 0.3,
            "obfuscation_rate": 0.2,
        },
    }
    assert {
        name: value for name, value in feature_rows[0].items() if value
    } == pytest.approx(expected)
    assert (
        not any(feature_rows[1].values())
        and feature_rows[3]["second_person_proximity"] == 0
    )


def test_detects_unseen_inflections_and_obfuscated_words(spark, model):
    clean_text = example(1001)
    rows = [
        (1, clean_text),
        (2, f"{clean_text} Zonklewort zonkleing"),
        (3, f"bl0rg! {clean_text} b.l.o.r.g"),
    ]
    assert [
        row.doc_id
        for row in model.drop_toxic(create_documents_df(spark, rows)).collect()
    ] == [1]


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    documents_df = create_documents_df(
        spark, [(n, example(n)) for n in range(1000, 1008)]
    )
    for saved in (model, ToxicityModel(0.25)):
        saved.save(spark, str(tmp_path))
        loaded = ToxicityModel.load(spark, str(tmp_path))
        assert_rows_equal(
            loaded.score(documents_df), map(tuple, saved.score(documents_df).collect())
        )


def test_edge_case_rows_are_scored_and_retained_with_all_columns(spark, model):
    documents_df = create_documents_df(spark, edge_case_rows())
    scores = [row.score for row in model.score(documents_df).collect()]
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= score < 0.5 for score in scores
    )
    assert_rows_equal(
        model.drop_toxic(documents_df), map(tuple, documents_df.collect())
    )
    assert model.score(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "labels, score",
    [([], 0), ([(1, 0), (2, 0)], 0), ([(1, 1)], 1), ([(1, 1), (2, 0)], 0.5)],
)
def test_too_few_labels_produce_constant_score(spark, labels, score):
    documents_df = create_documents_df(spark, [(1, "one"), (2, None)])
    fitted_model = fit_toxicity(
        documents_df, create_small_df(spark, labels, LABEL_SCHEMA), trees=1
    )
    assert [
        row.score for row in fitted_model.score(documents_df).collect()
    ] == pytest.approx([score, score])


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(sample_dir, "labels")
    }
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    queries.read(spark, sample_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    queries.read(spark, sample_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    scored = sorted(queries.toxicity_scores(spark, sample_dir).collect())
    held_out = [row for row in scored if row.held_out and row.doc_id in true_labels]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out]) >= 0.95
    )
    assert (
        np.mean([row.predicted for row in held_out if true_labels[row.doc_id]]) >= 0.75
    )
    scored_after_flip = sorted(queries.toxicity_scores(spark, str(tmp_path)).collect())
    assert [row.score for row in scored_after_flip] == pytest.approx(
        [row.score for row in scored]
    )
