from types import SimpleNamespace

import pytest

from loomcast import runtime
from loomcast.errors import InputError


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = runtime.materialize(spark.range(3))
    assert all(
        spark.conf.get(runtime.CHECKPOINT_SETTING) in path
        for path in materialized_df.inputFiles()
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="Set spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_only_small_lookups_get_broadcast_hint(spark, monkeypatch):
    lookup_df = runtime.materialize(spark.range(1000))
    assert runtime.broadcast_if_small(lookup_df) is not lookup_df
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 100)
    assert runtime.broadcast_if_small(lookup_df) is lookup_df


def test_dataframe_without_input_files_has_unknown_size_and_is_not_broadcast(spark):
    generated_df = spark.range(10**12)
    assert runtime.broadcast_if_small(generated_df) is generated_df


def test_run_concurrently_preserves_order_and_propagates_job_group_and_errors(spark):
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "planning")
    try:
        results = runtime.run_concurrently(
            spark, lambda: 1, lambda: context.getLocalProperty("spark.jobGroup.id")
        )
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert results == [1, "planning"]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, lambda: 1, lambda: 1 / 0)
