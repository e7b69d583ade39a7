"""Benchmark decontamination using spaced seeds, tolerating a few word substitutions.

A seed is the hash of the words at a mask's 1 positions, so words at its 0 positions may differ. Documents are joined
to benchmark items on their seeds. Each hit gives a candidate alignment, which is then verified word by word.
Everything runs in Spark SQL. If the benchmark is small enough to broadcast, the corpus seeds are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomcast.errors import InputError
from loomcast.llm.corpus import ROW_KEY, select_keyed_texts, text_or_empty, exclude_rows
from loomcast.llm.workspace import TempWorkspace, store
from loomcast.runtime import broadcast_if_small


@dataclass(frozen=True)
class OverlapCriteria:
    """Defines contamination as `window` aligned words with at most `substitutions` mismatches.

    The masks must be lossless: for any set of substitution positions, at least one mask must fit in the window with
    none of its 1 positions on a substitution.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("111111", "11001010011")

    def __post_init__(self) -> None:
        placements = [
            {shift + position for position in _mask_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise InputError(
                    f"The masks {self.masks} miss a window whose words {replaced} are replaced."
                )


def _mask_positions(mask: str) -> list[int]:
    return [position for position, digit in enumerate(mask) if digit == "1"]


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: OverlapCriteria = OverlapCriteria(),
) -> DataFrame:
    """Return one row per verified alignment of a document (`doc_id`, `text`) with a benchmark item (`item_id`, `text`).

    The output has `doc_id`, `item_id`, the document's word range [`first_word`, `end_word`) and `n_matched`, the
    number of words in that range that match the item. Words are runs of letters and digits, compared
    case-insensitively. Items shorter than the window must match exactly and in full. Items shorter than every mask
    never match, as they can't be distinguished from chance matches.

    Null and empty texts never match, and long texts are never truncated. Null IDs are allowed and duplicate rows are
    reported once. The result is empty if either input is empty.
    """
    return _compute_overlaps(documents, benchmark, criteria).drop(*ROW_KEY, "item")


def build_contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: OverlapCriteria = OverlapCriteria(),
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` (items matched) and `most_matched` (max `n_matched`) per input row."""
    overlap_stats = _compute_overlaps(documents, benchmark, criteria).groupBy(ROW_KEY)
    overlap_stats = overlap_stats.agg(
        F.count_distinct("item").alias("n_items"),
        F.max("n_matched").alias("most_matched"),
    )
    report = (
        select_keyed_texts(documents)
        .join(broadcast_if_small(overlap_stats), ROW_KEY, "left")
        .fillna(0, overlap_stats.columns)
    )
    return report.select(
        "doc_id",
        (F.col("n_items") > 0).alias("contaminated"),
        "n_items",
        "most_matched",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: OverlapCriteria = OverlapCriteria(),
) -> DataFrame:
    """Drop the rows for which `find_overlaps` reports a match, preserving all columns."""
    return exclude_rows(documents, _compute_overlaps(documents, benchmark, criteria))


def _split_words() -> Column:
    return F.array_remove(
        F.split(F.lower(text_or_empty()), r"[^\p{L}\p{M}\p{N}]+"), ""
    ).alias("words")


def _explode_seeds(
    texts: DataFrame, passthrough_columns: list[str], masks: tuple[str, ...]
) -> DataFrame:
    """Return one row per word position (`place`) and mask, with a `seed` that is null where the mask does not fit."""
    hashed = texts.select(
        *passthrough_columns,
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    exploded = hashed.select("*", F.posexplode_outer("hashes").alias("place", "word"))
    position, hashes = F.col("place"), F.col("hashes")
    seeds = [
        F.when(
            position + len(mask) <= F.size(hashes),
            F.xxhash64(
                F.lit(mask_index),
                *(F.get(hashes, position + offset) for offset in _mask_positions(mask)),
            ),
        )
        for mask_index, mask in enumerate(masks)
    ]
    return exploded.select(
        *passthrough_columns, "place", F.explode(F.array(*seeds)).alias("seed")
    )


def _compute_overlaps(
    documents: DataFrame, benchmark: DataFrame, criteria: OverlapCriteria
) -> DataFrame:
    texts = select_keyed_texts(documents)
    with TempWorkspace(documents.sparkSession) as workspace:
        items = benchmark.select(
            "item_id", F.xxhash64("item_id", "text").alias("item"), _split_words()
        )
        items = workspace.store(
            items.dropDuplicates(["item"]).withColumn("length", F.size("words"))
        )
        seed_index = _explode_seeds(
            items, ["item", "length"], criteria.masks
        ).withColumnRenamed("place", "item_place")
        seed_index = broadcast_if_small(
            workspace.store(seed_index.filter(F.col("seed").isNotNull()))
        )

        hits = _explode_seeds(
            texts.select(*ROW_KEY, _split_words()), ROW_KEY, criteria.masks
        ).join(seed_index, "seed")
        alignment = F.struct(
            "item", "length", (F.col("place") - F.col("item_place")).alias("shift")
        )
        alignments_by_doc = workspace.store(
            hits.groupBy(ROW_KEY).agg(F.collect_set(alignment).alias("alignments"))
        )

        candidates = texts.join(broadcast_if_small(alignments_by_doc), ROW_KEY)
        candidates = candidates.select(
            "doc_id", *ROW_KEY, _split_words(), "alignments"
        ).select("*", F.inline("alignments"))
        passage_start = F.greatest("shift", F.lit(0))
        passage = F.slice(
            "words", passage_start + 1, F.col("length") + F.col("shift") - passage_start
        )
        passages = candidates.select(
            "doc_id",
            *ROW_KEY,
            "item",
            "shift",
            passage_start.alias("first"),
            passage.alias("passage"),
        )
        return store(
            _verify_alignments(
                passages.join(broadcast_if_small(items), "item"), criteria
            ).distinct()
        )


def _verify_alignments(alignments: DataFrame, criteria: OverlapCriteria) -> DataFrame:
    """Filter to alignments with enough matching words in one window, and return the span covering those windows."""
    passage_start = F.col("first")
    matches = F.col("matches")

    def position_if_match(word: Column, offset: Column) -> Column:
        return F.when(
            word == F.get("words", passage_start - F.col("shift") + offset),
            passage_start + offset,
        )

    with_matches = alignments.withColumn(
        "matches", F.array_compact(F.transform("passage", position_if_match))
    )
    min_matches = F.when(F.col("length") < criteria.window, F.col("length")).otherwise(
        criteria.window - criteria.substitutions
    )

    def index_if_window_start(position: Column, match_index: Column) -> Column:
        return F.when(
            F.get(matches, match_index + min_matches - 1) - position < criteria.window,
            match_index,
        )

    with_window_starts = with_matches.withColumn(
        "openings", F.array_compact(F.transform(matches, index_if_window_start))
    )
    first_index = F.array_min("openings")
    last_index = F.array_max("openings") + min_matches - 1
    is_long_enough = F.size("passage") >= F.least("length", F.lit(criteria.window))
    return with_window_starts.filter(is_long_enough & (F.size("openings") > 0)).select(
        "doc_id",
        *ROW_KEY,
        "item",
        "item_id",
        F.get(matches, first_index).alias("first_word"),
        (F.get(matches, last_index) + 1).alias("end_word"),
        (last_index - first_index + 1).alias("n_matched"),
    )
