"""Intermediate tables in shared storage, for jobs whose accumulated shuffle files would otherwise fill the disks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from loomcast.runtime import new_scratch_folder
from loomcast.sources import files

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize `df` as a Parquet table that survives executor loss, and clean up its upstream shuffle files.

    Adaptive query execution can split a hot key in a join with a materialized table, but not in a join directly on
    an aggregate. If no path is given, the table is kept until `loomcast.runtime.clear_scratch` is called.
    """
    spark = df.sparkSession
    path = path or new_scratch_folder(spark)
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


class TempWorkspace:
    """Context manager that stores intermediate tables in a temporary folder and deletes it on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_scratch_folder(spark)

    def __enter__(self) -> TempWorkspace:
        return self

    def __exit__(self, *_) -> None:
        files.remove(self._spark, self._folder)

    def store(self, df: DataFrame) -> DataFrame:
        return store(df, files.join(self._folder, uuid.uuid4().hex))
