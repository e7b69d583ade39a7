"""Streaming sources and helpers for starting and stopping queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil
from threading import RLock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loomcast.runtime import SHUFFLE_PARTITIONS_SETTING, new_scratch_folder
from loomcast.sources import files
from loomcast.sources.keyed import KeyedTable
from loomcast.sources.tables import read_table

REPLAY_BATCHES = 3
_MIN_ROWS_PER_FILE = 25_000
_BYTES_PER_STATE_PARTITION = 8 * 2**20
_QUERY_START_LOCK = RLock()

# State holds every key ever seen, so store it on disk with RocksDB unless the session is configured otherwise.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamingPipeline:
    """Running streaming queries and the table they maintain."""

    table: KeyedTable
    queries: Sequence[StreamingQuery]

    def finish(self) -> DataFrame:
        """Wait for all queries to terminate and return the table. If one fails, the others are stopped."""
        active_queries = self.queries
        try:
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=5)
                ]
        finally:
            self.stop()
        return self.table.read()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files that arrive in a folder as a stream."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(str(folder))


def replay_archive(
    spark: SparkSession,
    archive_path: str,
    schema: StructType,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a Parquet table as a stream of several micro-batches.

    Each micro-batch consists of whole files from one folder. An archive with too few top-level Parquet files is
    first rewritten to a scratch folder.
    """
    archive_df = read_table(spark, archive_path, schema, "archive")
    if len(files.glob_paths(spark, archive_path, "*.parquet")) < num_batches:
        archive_path = new_scratch_folder(spark)
        rows_per_batch = ceil(archive_df.count() / num_batches)
        files_per_batch = min(
            rows_per_batch // _MIN_ROWS_PER_FILE + 1,
            spark.sparkContext.defaultParallelism,
        )
        archive_df.write.option(
            "maxRecordsPerFile", ceil(rows_per_batch / files_per_batch)
        ).parquet(archive_path)
        archive_df = spark.read.schema(schema).parquet(archive_path)
    return read_file_stream(
        spark, archive_path, schema, ceil(len(archive_df.inputFiles()) / num_batches)
    )


def backfill(
    spark: SparkSession,
    archive_path: str,
    schema: StructType,
    start_pipeline: Callable[[DataFrame], StreamingPipeline],
) -> DataFrame:
    """Run a pipeline on the stream from `replay_archive` and return its table.

    Adaptive query execution doesn't coalesce state store partitions, and each one costs a commit per micro-batch.
    Since the input size is known up front, small archives use fewer shuffle partitions.
    """
    stream_df = replay_archive(spark, archive_path, schema)
    target_partitions = max(
        files.size(spark, archive_path) // _BYTES_PER_STATE_PARTITION,
        spark.sparkContext.defaultParallelism,
    )
    num_partitions = min(
        int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)), target_partitions
    )
    with _override_session_conf(spark, {SHUFFLE_PARTITIONS_SETTING: num_partitions}):
        pipeline = start_pipeline(stream_df)
    return pipeline.finish()


def deduplicate_stream(stream_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row per key. Assumes that rows sharing a key are identical and that no column is nested.

    Streaming `dropDuplicates` shuffles every row, so each Arrow batch is deduplicated first. This prevents a row
    that is delivered millions of times from skewing a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(key)
    )


def start_upsert_query(
    stream_df: DataFrame,
    table: KeyedTable,
    every: str | None = None,
    batch_handler: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start a query that upserts each micro-batch into the table, or passes the batch and its id to `batch_handler`.

    By default, the query processes the available data and stops. If `every` gives a trigger interval, such as
    "5 minutes", it keeps running. The checkpoint is stored next to the table, because the table's version numbers
    are the checkpoint's batch ids.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_reached(batch_id):
            # This replayed batch is already written, but Spark only commits streaming state when it computes a batch.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{table.location}_checkpoint"
    )
    spark = stream_df.sparkSession
    with _override_session_conf(
        spark,
        {
            name: spark.conf.get(name, value)
            for name, value in STATE_STORE_DEFAULTS.items()
        },
    ):
        return (
            writer.foreachBatch(batch_handler or upsert_batch)
            .trigger(**trigger)
            .start()
        )


@contextmanager
def _override_session_conf(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them at startup, so they can be restored right after."""
    with _QUERY_START_LOCK:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
