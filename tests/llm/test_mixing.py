"""Tests for source mixing against an iterative reference implementation of the budget allocation."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loomcast.llm import queries
from loomcast.llm.mixing import plan_mix, with_running_totals
from loomcast.llm.workspace import TempWorkspace
from loomcast.operators.frames import create_small_df
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    random_words,
    assert_rows_equal,
    split_words,
)
from tests.support import read_rows, session_settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def reference_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        budget_per_weight = (1.5 * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if budget_per_weight * weight > 2 * sizes[source]
        ]
        if not capped_sources:
            return sizes, targets | {
                source: budget_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def assert_matches_targets(allocations, rows):
    sizes, targets = reference_targets(rows)
    assert Counter((row.doc_id, row.size) for row in allocations) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    for source, target in targets.items():
        source_rows = [row for row in allocations if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert sum(row.taken for row in source_rows) == math.floor(
            source_rows[0].target
        )
        assert all(0 <= row.taken <= 2 * row.size for row in source_rows)
        assert sum(1 for row in source_rows if row.size and row.taken % row.size) <= 1


def test_running_totals_span_range_partitions(spark):
    rows = [("hot" if n % 3 else f"g{n % 4}", n * 7 % 601, n) for n in range(600)]
    expected = [
        (*row, sum(v for g, k, v in rows if g == row[0] and k < row[1])) for row in rows
    ]
    with session_settings(spark, NO_COALESCE_CONF), TempWorkspace(spark) as workspace:
        df = create_small_df(spark, rows, "g string, k long, v long")
        assert_rows_equal(
            with_running_totals(df, ["g"], ["k"], ["v"], workspace), expected
        )


def test_mix_respects_source_budgets_and_truncates_texts(spark):
    sources = ["hot", "hot", "hot", "Z", "", "é", None, "b", "a"]
    rows = [
        (n, "\n".join(random_words(n, n % 23)) + " ", sources[n % 9])
        for n in range(400)
    ]
    rows += [(doc_id, text, "odd") for doc_id, text in set(edge_case_rows())] + [
        (600, None, "hollow")
    ]
    documents_df = create_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    with session_settings(spark, NO_COALESCE_CONF):
        mix_plan = queries.plan_standard_mix(documents_df)
    allocations = mix_plan.amounts().collect()
    assert_matches_targets(allocations, rows)
    assert_rows_equal(
        queries.plan_standard_mix(create_documents_df(spark, rows[::-1])).amounts(),
        map(tuple, allocations),
    )

    mixed_df = mix_plan.apply(documents_df)
    actual_word_counts = Counter()
    planned_word_counts = Counter()
    assert mixed_df.dtypes == documents_df.dtypes
    for row in mixed_df.collect():
        assert row.n_chars == (None if row.text is None else len(row.text))
        assert any(
            doc_id == row.doc_id and (text or "").startswith(row.text or "")
            for doc_id, text, _ in rows
        )
        actual_word_counts[row.doc_id] += len(split_words(row.text))
    for row in allocations:
        planned_word_counts[row.doc_id] += row.taken
    assert actual_word_counts == planned_word_counts


def test_duplicate_rows_split_allocation_and_unweighted_sources_get_zero(spark):
    documents_df = create_documents_df(
        spark, [(1, "a b c d", "x")] * 3 + [(2, "a b", "y"), (3, "a b", "z")]
    )
    weights_df = create_small_df(
        spark, [("x", 1.0), ("y", 0.0), ("absent", 9.0)], "source string, weight double"
    )
    allocations_df = plan_mix(
        documents_df, weights_df, share=0.5, max_epochs=4
    ).amounts()
    assert_rows_equal(
        allocations_df.select("doc_id", "target", "taken"),
        [(1, 8.0, 2)] * 3 + [(2, 0.0, 0), (3, 0.0, 0)],
    )


def test_empty_corpus_produces_empty_mix(spark):
    mix_plan = queries.plan_standard_mix(create_documents_df(spark, []))
    assert (
        mix_plan.amounts().collect() == []
        and mix_plan.apply(create_documents_df(spark, [])).collect() == []
    )


def test_mixing_query_matches_reference_on_sample_data(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_rows(sample_dir, "documents")
    ]
    assert_matches_targets(queries.source_mixing(spark, sample_dir).collect(), rows)
