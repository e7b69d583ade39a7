"""Learn lexicons of toxic words and stems from labelled examples in any language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomcast.llm.arrays import split_batches, unique_with_counts, is_run_start
from loomcast.llm.corpus import SHARD_BYTES
from loomcast.llm.toxicity_features import Lexicon, TokenizedTexts

NUM_FOLDS = 4
MAX_TERMS = 50_000

MAX_USES_PER_TEXT = 3
MIN_STRENGTH = 0.3
CONFIDENCE_Z_SCORE = 2.0
VOTES_PER_TEXT = 3
MIN_VOTES = 2


def learn_lexicons(examples_df: DataFrame, toxic_rate: float) -> list[Lexicon]:
    """Return one lexicon per held-out fold, followed by one trained on all folds.

    `examples_df` must be materialized and have the columns `text`, `toxic` and `fold`. A term's strength measures how
    far the lower confidence bound of its toxic rate exceeds the baseline `toxic_rate`. Each toxic text then votes for
    its strongest terms. Terms with too few votes are dropped, since they only co-occur with the actual toxic terms.
    """
    counts_df = _count_terms(examples_df)
    strengths = F.array(
        *(
            _term_strength(held_out_fold, toxic_rate)
            for held_out_fold in range(NUM_FOLDS + 1)
        )
    )
    scored_df = counts_df.select("term", strengths.alias("strengths")).withColumn(
        "best", F.array_max("strengths")
    )
    ranked_df = scored_df.filter((F.col("best") > 0) & (F.col("term") != "")).orderBy(
        F.desc("best"), "term"
    )
    top_terms = ranked_df.limit(MAX_TERMS).toArrow()
    terms = top_terms["term"].combine_chunks()
    candidates = Lexicon(
        terms,
        top_terms["strengths"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FOLDS + 1),
    )

    is_selected = np.zeros(candidates.strengths.shape, bool)
    for term_id, held_out_fold in _select_terms_by_vote(
        examples_df.filter(F.col("toxic") == 1), candidates
    ).collect():
        is_selected[term_id, held_out_fold] = True
    return [
        Lexicon(terms.filter(mask), scores[mask])
        for mask, scores in zip(is_selected.T, candidates.strengths.T)
    ]


def _count_terms(examples_df: DataFrame) -> DataFrame:
    """Count term occurrences by label and fold, capped per text so that no single text can qualify a term."""
    count_cols = [
        f"{label}{fold}" for label in ("clean", "toxic") for fold in range(NUM_FOLDS)
    ]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text", SHARD_BYTES):
            tokens = TokenizedTexts(chunk["text"])
            col_indices = (
                chunk["toxic"].to_numpy() * NUM_FOLDS + chunk["fold"].to_numpy()
            )
            for terms in tokens.terms():
                terms = terms.dictionary_encode()
                term_ids = terms.indices.to_numpy().astype(np.int64)[tokens.spelling]
                pairs, pair_counts = unique_with_counts(
                    term_ids * len(chunk) + tokens.text
                )
                counts = np.zeros((len(count_cols), len(terms.dictionary)), np.int64)
                np.add.at(
                    counts,
                    (col_indices[pairs % len(chunk)], pairs // len(chunk)),
                    pair_counts.clip(max=MAX_USES_PER_TEXT),
                )
                yield pa.record_batch(
                    {"term": terms.dictionary, **dict(zip(count_cols, counts))}
                )

    partial_counts_df = examples_df.mapInArrow(
        count_partition,
        ", ".join(["term string", *(f"{name} long" for name in count_cols)]),
    )
    return partial_counts_df.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def _term_strength(held_out_fold: int, toxic_rate: float) -> Column:
    """Return the Wilson lower bound of a term's toxic rate, rescaled so that the baseline `toxic_rate` maps to 0."""
    clean, toxic = (
        sum(
            F.col(f"{label}{fold}").cast("double")
            for fold in range(NUM_FOLDS)
            if fold != held_out_fold
        )
        for label in ("clean", "toxic")
    )
    z_squared = CONFIDENCE_Z_SCORE**2
    margin = CONFIDENCE_Z_SCORE * F.sqrt(
        F.try_divide(toxic * clean, toxic + clean) + z_squared / 4
    )
    strength = (
        (toxic + z_squared / 2 - margin) / (toxic + clean + z_squared) - toxic_rate
    ) / (1 - toxic_rate)
    return F.when(strength >= MIN_STRENGTH, strength).otherwise(0.0)


def _select_terms_by_vote(toxic_df: DataFrame, candidates: Lexicon) -> DataFrame:
    """Return the pairs of candidate index (`entry`) and held-out fold (`left_out`) with at least `MIN_VOTES` votes."""

    def emit_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text", SHARD_BYTES):
            tokens = TokenizedTexts(chunk["text"])
            folds = chunk["fold"].to_numpy()
            for positions, term_ids in candidates.hits(tokens):
                text_ids, term_ids = np.divmod(
                    unique_with_counts(tokens.text[positions] * MAX_TERMS + term_ids)[
                        0
                    ],
                    MAX_TERMS,
                )
                rank = np.arange(len(text_ids)) - np.maximum.accumulate(
                    np.arange(len(text_ids)) * is_run_start(text_ids)
                )
                for held_out_fold, strengths in enumerate(candidates.strengths.T):
                    ranked_ids = term_ids[np.lexsort((-strengths[term_ids], text_ids))]
                    votes = ranked_ids[
                        (rank < VOTES_PER_TEXT)
                        & (strengths[ranked_ids] > 0)
                        & (folds[text_ids] != held_out_fold)
                    ]
                    yield pa.record_batch(
                        {"entry": votes, "left_out": np.full(len(votes), held_out_fold)}
                    )

    votes_df = toxic_df.mapInArrow(emit_votes, "entry long, left_out long")
    return (
        votes_df.groupBy("entry", "left_out")
        .count()
        .filter(F.col("count") >= MIN_VOTES)
        .drop("count")
    )
