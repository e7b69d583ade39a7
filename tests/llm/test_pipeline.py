"""Tests for the corpus pipeline, validating each stage against the output of the previous one."""

import pytest

import corpus_pipeline
from loomcast.llm import queries, workspace
from loomcast.llm.token_files import read_token_files
from loomcast.llm.workspace import TempWorkspace, store
from loomcast.sources import files
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    reference_jaccard_dedup,
    assert_rows_equal,
    split_words,
)
from tests.support import read_rows


def run_pipeline_stages(spark, documents_df, data_dir):
    """Run the stages in order and return the collected output rows of each."""
    results = []
    for _, stage in corpus_pipeline.STAGES:
        output_df = store(stage(spark, documents_df, data_dir))
        assert (
            stage is corpus_pipeline.write_tokens
            or output_df.dtypes == documents_df.dtypes
        )
        documents_df = output_df
        results.append(documents_df.collect())
    return results


def test_each_stage_produces_expected_output(spark, tiny_dir, tmp_path):
    non_toxic, deduped, decontaminated, mixed, manifest = run_pipeline_stages(
        spark, queries.read(spark, tiny_dir, "documents"), tiny_dir
    )
    labels = read_rows(tiny_dir, "labels")
    retained_ids = {row.doc_id for row in non_toxic}
    assert sum(
        (row["doc_id"] in retained_ids) != row["toxic"] for row in labels
    ) >= 0.9 * len(labels)
    components = reference_jaccard_dedup([(row.doc_id, row.text) for row in non_toxic])
    assert sorted(row.doc_id for row in deduped) == sorted(
        {root for _, _, root, _ in components}
    )
    passages = [row["text"] for row in read_rows(tiny_dir, "benchmark")]
    assert set(decontaminated) < set(deduped) and not any(
        passage in row.text for row in decontaminated for passage in passages
    )
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (decontaminated, mixed)
    )
    assert words_after == pytest.approx(
        1.5 * words_before, abs=len({row.source for row in decontaminated})
    )
    assert sorted(row.doc_id for row in manifest) == sorted(row.doc_id for row in mixed)

    assert_rows_equal(
        corpus_pipeline.run(spark, tiny_dir, f"{tmp_path}/tokens"), map(tuple, manifest)
    )
    assert read_token_files(spark, f"{tmp_path}/tokens").count() == len(manifest)


def test_all_stages_handle_edge_case_rows(spark, tiny_dir):
    non_toxic, deduped, decontaminated, mixed, manifest = run_pipeline_stages(
        spark, create_documents_df(spark, edge_case_rows()), tiny_dir
    )
    assert (
        len(non_toxic) == len(edge_case_rows())
        and len(deduped) == len(decontaminated) == len(edge_case_rows()) - 1
    )
    assert {row.doc_id for row in manifest} == {
        row.doc_id for row in decontaminated
    } and len(manifest) == len(mixed)


def test_all_stages_handle_empty_corpus(spark, tiny_dir):
    assert run_pipeline_stages(spark, create_documents_df(spark, []), tiny_dir) == [
        []
    ] * len(corpus_pipeline.STAGES)


@pytest.mark.parametrize(
    "query", [queries.benchmark_decontamination, queries.source_mixing]
)
def test_native_operators_avoid_python_udfs_and_cross_joins(
    spark, tiny_dir, monkeypatch, query
):
    plans = []

    def record_plan_and_store(df, path=None):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df, path)

    monkeypatch.setattr(workspace, "store", record_plan_and_store)
    record_plan_and_store(query(spark, tiny_dir))
    assert len(plans) > 3
    assert not any(
        node in plan
        for plan in plans
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )


def test_workspace_is_cleaned_up_on_failure(spark):
    with pytest.raises(ZeroDivisionError), TempWorkspace(spark) as temp_workspace:
        paths = temp_workspace.store(spark.range(3)).inputFiles()
        raise ZeroDivisionError
    assert paths and not any(files.exists(spark, path) for path in paths)
