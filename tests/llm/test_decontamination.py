"""Tests for benchmark decontamination against a brute-force search over all alignments."""

import re
from itertools import combinations

import numpy as np
import pytest

from loomcast.errors import InputError
from loomcast.llm import queries
from loomcast.llm.decontamination import (
    OverlapCriteria,
    build_contamination_report,
    drop_contaminated,
    find_overlaps,
)
from loomcast.operators.frames import create_small_df
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    edge_case_rows,
    random_words,
    assert_rows_equal,
)
from tests.support import read_rows

ITEM_SCHEMA = "item_id long, text string"


def reference_overlaps(documents, items):
    def hash_words(text):
        return np.array(
            [hash(word) for word in re.findall(r"[^\W_]+", (text or "").lower())]
        )

    overlaps, items = set(), [(item_id, hash_words(text)) for item_id, text in items]
    for doc_id, text in documents:
        doc_hashes = hash_words(text)
        for item_id, item_hashes in items:
            window_size, min_matches = (
                (13, 11)
                if len(item_hashes) >= 13
                else (len(item_hashes), max(len(item_hashes), 6))
            )
            doc_positions, item_positions = np.nonzero(
                doc_hashes[:, None] == item_hashes
            )
            offsets, counts = np.unique(
                doc_positions - item_positions, return_counts=True
            )
            for offset in offsets[counts >= min_matches]:
                match_positions = set(
                    doc_positions[doc_positions - item_positions == offset].tolist()
                )
                starts = range(
                    max(offset, 0),
                    min(offset + len(item_hashes), len(doc_hashes)) - window_size + 1,
                )
                window_matches = (
                    match_positions & set(range(start, start + window_size))
                    for start in starts
                )
                if overlap := set().union(
                    *(
                        matches
                        for matches in window_matches
                        if len(matches) >= min_matches
                    )
                ):
                    num_matched = sum(
                        min(overlap) <= pos <= max(overlap) for pos in match_positions
                    )
                    overlaps.add(
                        (doc_id, item_id, min(overlap), max(overlap) + 1, num_matched)
                    )
    return overlaps


def test_detects_overlap_with_two_substitutions_but_not_three(spark):
    item_words = [f"q{n}" for n in range(13)]
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        [
            "before",
            *("other" if n in positions else word for n, word in enumerate(item_words)),
        ]
        for positions in substitutions
    ]
    documents_df = create_documents_df(
        spark, [(n, " ".join(words)) for n, words in enumerate(texts)]
    )
    report_df = build_contamination_report(
        documents_df, create_small_df(spark, [(1, " ".join(item_words))], ITEM_SCHEMA)
    )
    assert_rows_equal(
        report_df,
        [
            (n, *((True, 1, 11) if len(positions) == 2 else (False, 0, 0)))
            for n, positions in enumerate(substitutions)
        ],
    )


def test_overlaps_match_reference(spark):
    passages = [
        random_words(f"item{n}", size) for n, size in enumerate((40, 25, 13, 12, 6, 5))
    ]
    items = [(n, " ".join(words)) for n, words in enumerate(passages)]
    items += [
        items[0],
        (None, items[1][1]),
        (7, None),
        (8, ""),
        (9, "la " * 15),
        (10, edge_case_rows()[-1][1][-200:]),
    ]
    rows = edge_case_rows() + [
        (500, ", ".join(passages[0]).upper()),
        (501, " ".join(passages[0][20:] + passages[1][:14])),
    ]
    for n in range(120):
        rows.append(
            (
                n,
                " ".join(
                    random_words(n, n % 5)
                    + apply_random_edits(passages[n % 6], n, n // 12)
                    + random_words(-n, n % 3)
                ),
            )
        )
    expected = reference_overlaps(rows, items)
    documents_df = create_documents_df(spark, rows)
    benchmark_df = create_small_df(spark, items, ITEM_SCHEMA)
    assert_rows_equal(find_overlaps(documents_df, benchmark_df), expected)
    contaminated_ids = {doc_id for doc_id, *_ in expected}
    assert {
        500,
        501,
        9005,
        9008,
        3,
        4,
    } <= contaminated_ids and 5 not in contaminated_ids
    clean_rows = [
        tuple(row)
        for row in documents_df.collect()
        if row.doc_id not in contaminated_ids
    ]
    assert_rows_equal(drop_contaminated(documents_df, benchmark_df), clean_rows)


def test_rejects_masks_that_can_miss_a_window():
    with pytest.raises(InputError, match="miss a window"):
        OverlapCriteria(masks=("111111",))


def test_handles_empty_inputs(spark):
    benchmark_df = create_small_df(spark, [(1, "a b c d e f g")], ITEM_SCHEMA)
    assert (
        build_contamination_report(
            create_documents_df(spark, []), benchmark_df
        ).collect()
        == []
    )
    assert_rows_equal(
        build_contamination_report(
            create_documents_df(spark, [(None, "a b")]), benchmark_df.limit(0)
        ),
        [(None, False, 0, 0)],
    )


def test_decontamination_query_matches_reference_on_sample_data(
    spark, sample_dir, sample_texts
):
    items = [
        (row["item_id"], row["text"]) for row in read_rows(sample_dir, "benchmark")
    ]
    contaminated_ids = {
        doc_id for doc_id, *_ in reference_overlaps(sample_texts, items)
    }
    report_df = queries.benchmark_decontamination(spark, sample_dir).select(
        "doc_id", "contaminated"
    )
    assert contaminated_ids
    assert_rows_equal(
        report_df, [(doc_id, doc_id in contaminated_ids) for doc_id, _ in sample_texts]
    )
