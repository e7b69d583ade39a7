"""Toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration.

The lexicon behind the features is also learned from the labels. To avoid target leakage, the trees and calibration
are fitted on out-of-fold features: each example is featurized with a lexicon learned without its fold.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomcast.errors import InputError
from loomcast.llm.arrays import to_byte_buffer, slice_by_size
from loomcast.llm.corpus import SHARD_BYTES, text_or_empty
from loomcast.llm.toxicity_features import FEATURES, Lexicon, features
from loomcast.llm.toxicity_lexicon import NUM_FOLDS, learn_lexicons
from loomcast.llm.workspace import TempWorkspace
from loomcast.runtime import broadcast_if_small, ensure_parallelism
from loomcast.sources import files, outputs

MAX_EXAMPLES = 30_000
NUM_TREES = 20
THRESHOLD = 0.5
SEED = 42

TREE_DEPTH = 3
CALIBRATION_MODULUS = 4
EXAMPLES_PER_TASK = 50_000
# Isotonic calibration has flat steps. Blend in this fraction of the raw probability to preserve ranking within a step.
UNCALIBRATED_SHARE = 0.001


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. Unless trained on both classes, it has no trees and scores every text as `toxic_share`."""

    toxic_share: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `score`, the probability that it is toxic, based only on its text.

        Null texts are scored as empty strings, and long texts are never truncated. Rows are scored independently, so
        null ids and duplicate rows are preserved. Empty input produces empty output.
        """
        return self._scored(documents).select("row.doc_id", "score")

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below `threshold`, preserving all input columns."""
        return (
            self._scored(documents).filter(F.col("score") < threshold).select("row.*")
        )

    def save(self, spark: SparkSession, location: str) -> None:
        """Publish the model to `location`, replacing any existing model."""

        def write_model(folder: str) -> None:
            metadata = {"toxic_share": self.toxic_share}
            if self.trees is not None:
                metadata |= {
                    "terms": self.lexicon.terms.to_pylist(),
                    "strengths": self.lexicon.strengths.tolist(),
                }
                self.trees.write().session(spark).save(files.join(folder, "trees"))
                self.calibration.write().session(spark).save(
                    files.join(folder, "calibration")
                )
            files.write_text(
                spark, files.join(folder, "model.json"), json.dumps(metadata)
            )

        outputs.publish(spark, location, write_model)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> ToxicityModel:
        if (folder := outputs.get_current_folder(spark, location)) is None:
            raise InputError(f"Found no toxicity model at {location}.")
        metadata = json.loads(files.read_text(spark, files.join(folder, "model.json")))
        if "terms" not in metadata:
            return cls(metadata["toxic_share"])
        return cls(
            metadata["toxic_share"],
            Lexicon(
                pa.array(metadata["terms"], pa.string()),
                np.array(metadata["strengths"]),
            ),
            GBTClassificationModel.read()
            .session(spark)
            .load(files.join(folder, "trees")),
            IsotonicRegressionModel.read()
            .session(spark)
            .load(files.join(folder, "calibration")),
        )

    def _scored(self, documents: DataFrame) -> DataFrame:
        row = F.struct("*").alias("row")
        if self.trees is None:
            return documents.select(row, F.lit(self.toxic_share).alias("score"))
        features_df = ensure_parallelism(documents).select(
            row, _feature_vector([self.lexicon], F.lit(0))
        )
        calibrated = self.calibration.transform(
            _with_raw_score(features_df, self.trees)
        )
        score = F.col("calibrated") + UNCALIBRATED_SHARE * (
            F.col("raw") - F.col("calibrated")
        )
        return calibrated.select("row", score.alias("score"))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    trees: int = NUM_TREES,
    seed: int = SEED,
) -> ToxicityModel:
    """Fit a classifier on up to `max_examples` hash-sampled documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Labels with a null id, a null value or no matching document are ignored. An id or text with conflicting labels is
    treated as toxic, and texts are deduplicated. Null texts are treated as empty. With no examples, all scores are 0.
    """
    with TempWorkspace(documents.sparkSession) as workspace:
        examples = workspace.store(
            _sample_examples(documents, labels, max_examples, seed, workspace)
        )
        counts = {
            (toxic, held): count
            for toxic, held, count in examples.groupBy("toxic", "held")
            .count()
            .collect()
        }
        total = sum(counts.values())
        toxic_share = sum(count for (toxic, _), count in counts.items() if toxic) / max(
            total, 1
        )
        if toxic_share in (0, 1):
            return ToxicityModel(toxic_share)

        *fold_lexicons, lexicon = learn_lexicons(examples, toxic_share)
        features_df = examples.select(
            "lot", "toxic", "held", _feature_vector(fold_lexicons, F.col("fold"))
        )
        # Deterministic partitioning and row order make training reproducible.
        num_tasks = math.ceil(total / EXAMPLES_PER_TASK)
        features_df = workspace.store(
            features_df.repartition(
                num_tasks, F.pmod("lot", F.lit(num_tasks))
            ).sortWithinPartitions("lot")
        )
        # If the training or calibration split is missing a class, fit both stages on all examples.
        use_all_examples = F.lit(len(counts) < 4)
        gbt = GBTClassifier(
            labelCol="toxic", maxIter=trees, maxDepth=TREE_DEPTH, maxBins=128, seed=seed
        )
        gbt_model = gbt.fit(features_df.filter(~F.col("held") | use_all_examples))
        isotonic = IsotonicRegression(
            featuresCol="raw", labelCol="toxic", predictionCol="calibrated"
        )
        calibration = isotonic.fit(
            _with_raw_score(
                features_df.filter(F.col("held") | use_all_examples), gbt_model
            )
        )
        return ToxicityModel(toxic_share, lexicon, gbt_model, calibration)


def _sample_examples(
    documents: DataFrame,
    labels: DataFrame,
    limit: int,
    seed: int,
    workspace: TempWorkspace,
) -> DataFrame:
    """Sample distinct labelled texts, each with its hash (`lot`), `fold` and calibration holdout flag (`held`)."""
    valid_labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .dropna()
        .filter(F.col("toxic").isin(0, 1))
    )
    valid_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(documents, "doc_id", "left_semi")
    )
    sampled_labels = workspace.store(
        valid_labels.orderBy(F.xxhash64(F.lit(seed), "doc_id")).limit(limit)
    )
    texts = documents.select("doc_id", text_or_empty()).join(
        broadcast_if_small(sampled_labels), "doc_id"
    )
    distinct = texts.groupBy(F.xxhash64(F.lit(seed), "text").alias("lot"))
    distinct = distinct.agg(
        F.make_valid_utf8(F.first("text")).alias("text"), F.max("toxic").alias("toxic")
    )
    is_held_out = F.pmod(F.xxhash64("lot"), F.lit(CALIBRATION_MODULUS)) == 0
    return distinct.withColumns(
        {"fold": F.pmod("lot", F.lit(NUM_FOLDS)), "held": is_held_out}
    )


def _feature_vector(lexicons: Sequence[Lexicon], lexicon_index: Column) -> Column:
    """Build the feature vector column for `text`, using the lexicon at each row's `lexicon_index`."""

    @F.arrow_udf("array<double>")
    def featurize(texts: pa.Array, lexicon_indices: pa.Array) -> pa.Array:
        matrix = np.zeros((len(texts), len(FEATURES)))
        for rows in slice_by_size(to_byte_buffer(texts)[1], SHARD_BYTES):
            for index, lexicon in enumerate(lexicons):
                row_indices = rows.start + np.flatnonzero(
                    lexicon_indices[rows].to_numpy() == index
                )
                matrix[row_indices] = features(texts.take(row_indices), lexicon)
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(FEATURES), matrix.ravel()
        )

    return array_to_vector(
        featurize(F.make_valid_utf8(text_or_empty()), lexicon_index)
    ).alias("features")


def _with_raw_score(features_df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(features_df).withColumn(
        "raw", vector_to_array("probability")[1]
    )
