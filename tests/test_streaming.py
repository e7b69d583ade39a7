"""Tests that streaming output is independent of micro-batch boundaries, including after a failure and restart."""

import random
from datetime import datetime, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from loomcast import runtime
from loomcast.queries import loading_sql
from loomcast.queries.folder import DataFolder
from loomcast.sources import outputs, schemas
from loomcast.sources.tables import read_table
from loomcast.streaming import products, reports
from loomcast.streaming.flow import read_file_stream, replay_archive
from tests.support import (
    SCHEMAS,
    make_arrow_table,
    assert_same_rows,
    connect_duckdb,
    read_rows,
    collect_sorted_tuples,
    make_week_row,
)

# Per stream: source table, start function, table whose second write triggers a failure, and SQL for the expected result.
STREAM_CASES = {
    "latest weeks": (
        "weekly_feed",
        reports.track_latest_weeks,
        "latest_weeks",
        loading_sql.STREAM_LATEST_WEEKS,
    ),
    "family demand": (
        "weekly_feed",
        reports.track_family_demand,
        "family_demand",
        loading_sql.STREAM_FAMILY_DEMAND,
    ),
    "velocity": (
        "weekly_feed",
        reports.track_launch_velocity,
        "_reports",
        loading_sql.STREAM_LAUNCH_VELOCITY,
    ),
    "plan": (
        "weekly_scores",
        products.track_production_plan,
        "running_plan",
        loading_sql.STREAM_PRODUCTION_PLAN,
    ),
    "styles": (
        "new_products",
        products.track_product_styles,
        "styles",
        loading_sql.STREAM_NEW_PRODUCT_STYLES,
    ),
}


@pytest.mark.parametrize(
    "source, track, stopped_after, sql", STREAM_CASES.values(), ids=STREAM_CASES
)
def test_stream_resumes_after_failure(
    spark, awkward_dir, tmp_path, monkeypatch, source, track, stopped_after, sql
):
    rows = read_rows(awkward_dir, source)
    input_dir = tmp_path / "inbox"
    data = DataFolder(spark, awkward_dir)
    random.Random(1).shuffle(rows)
    input_dir.mkdir()
    static_inputs = (
        (products.StyleLookups.of(data.history, data.styles),)
        if source == "new_products"
        else ()
    )
    original_publish = outputs.publish

    def write_input_file(file_index):
        pq.write_table(
            make_arrow_table(rows[file_index::3], SCHEMAS[source]),
            input_dir / f"{file_index}.parquet",
        )

    def run_stream():
        return track(
            read_file_stream(spark, input_dir, SCHEMAS[source], files_per_batch=1),
            *static_inputs,
            tmp_path / "out",
        ).finish()

    def publish_and_fail(session, location, write, number=None, **kwargs):
        folder = original_publish(session, location, write, number, **kwargs)
        if number == 1 and location.endswith(stopped_after):
            raise OSError("stopped before the batch was committed")
        return folder

    write_input_file(0)
    write_input_file(1)
    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patcher.setattr(outputs, "publish", publish_and_fail)
        run_stream()
    write_input_file(2)
    assert_same_rows(
        cast_decimals_to_double(run_stream()), connect_duckdb(awkward_dir).sql(sql)
    )


def test_running_stream_applies_corrections_and_quarantines_invalid_reports(
    spark, tmp_path
):
    def make_report(report_id, day, sales, week_no=30):
        reported_at = datetime(2022, 8, day, tzinfo=timezone.utc)
        return {
            **make_week_row(1, week_no, sales),
            "report_id": report_id,
            "reported_at": reported_at,
        }

    def process_batch(file_name, *rows):
        pq.write_table(make_arrow_table(rows, schemas.FEED), tmp_path / file_name)
        (tmp_path / file_name).rename(input_dir / file_name)
        for query in flow.queries:
            query.processAllAvailable()
        return collect_sorted_tuples(
            read_table(spark, tmp_path / "latest_weeks"), "weekly_sales", "reports"
        )

    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    flow = reports.track_latest_weeks(
        read_file_stream(spark, input_dir, schemas.FEED),
        tmp_path,
        every="200 milliseconds",
    )
    try:
        assert process_batch(
            "first", make_report(1, 10, 5.0), make_report(2, 10, 1.0, week_no=54)
        ) == [(5.0, 1)]
        assert process_batch(
            "late",
            make_report(3, 2, 9.0),
            make_report(1, 10, 5.0),
            make_report(2, 10, 1.0, week_no=54),
        ) == [(5.0, 2)]
        assert process_batch(
            "corrected", make_report(4, 10, -2.0), make_report(5, 11, None)
        ) == [(-2.0, 3)]
        assert "rocksdb" in flow.queries[0].recentProgress[-1].json
    finally:
        flow.stop()
    quarantine_df = read_table(spark, tmp_path / "quarantine")
    assert collect_sorted_tuples(quarantine_df, "report_id", "reason") == [
        (2, "bad_week"),
        (5, "missing_value"),
    ]


def test_long_running_stream_cleans_up_scratch_files_and_compacts_only_changed_partitions(
    spark, tmp_path
):
    reported_at = datetime(2022, 8, 1, tzinfo=timezone.utc)
    input_dir = tmp_path / "weekly_feed.parquet"
    batches = [
        [
            make_week_row(product_id, 1, 1.0, id_season=88 + product_id % 2)
            for product_id in range(60)
        ]
    ]
    batches += [
        [make_week_row(7, 1 + batch_id // 2, float(batch_id), id_season=89)]
        for batch_id in range(19)
    ]
    input_dir.mkdir()
    scratch_dir = Path(runtime.new_scratch_folder(spark)).parent
    scratch_before = set(scratch_dir.glob("*"))
    for batch_id, rows in enumerate(batches):
        report_rows = [
            {**row, "report_id": 100 * batch_id + i, "reported_at": reported_at}
            for i, row in enumerate(rows)
        ]
        pq.write_table(
            make_arrow_table(report_rows, schemas.FEED),
            input_dir / f"{batch_id}.parquet",
        )
        if batch_id in (0, len(batches) - 1):
            result_df = reports.track_launch_velocity(
                read_file_stream(spark, input_dir, schemas.FEED, 1), tmp_path
            ).finish()
    assert_same_rows(
        result_df, connect_duckdb(tmp_path).sql(loading_sql.STREAM_LAUNCH_VELOCITY)
    )
    assert set(scratch_dir.glob("*")) == scratch_before
    for table_name in ("launch_velocity", "launch_velocity_reports"):
        initial_partitions, compacted_partitions = (
            len(list(snapshot_dir.glob("part=*")))
            for snapshot_dir in sorted(tmp_path.glob(f"{table_name}/*-whole-*"))
        )
        assert initial_partitions > 8 and compacted_partitions == 1


@pytest.mark.parametrize("files", [1, 6])
def test_archive_is_fully_replayed_in_multiple_batches(spark, tmp_path, files):
    archive_df = spark.range(600, numPartitions=files)
    batch_sizes = []
    archive_df.write.parquet(str(tmp_path / "archive"))
    writer = replay_archive(
        spark, tmp_path / "archive", archive_df.schema
    ).writeStream.trigger(availableNow=True)
    query = writer.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    ).start(checkpointLocation=tmp_path / "at")
    query.awaitTermination()
    assert batch_sizes == [200, 200, 200]


def cast_decimals_to_double(df):
    return df.withColumns(
        {
            name: F.col(name).cast("double")
            for name, dtype in df.dtypes
            if "decimal" in dtype
        }
    )
