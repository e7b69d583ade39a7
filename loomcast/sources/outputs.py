"""Versioned outputs with atomic commits.

An output location holds numbered versions. Each is written to its own folder and is committed only once its
marker file exists, so a job that fails midway leaves the previous version active, even on object stores
without atomic renames. Earlier versions are left untouched for readers that are still using them.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import IntEnum
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loomcast.errors import InputError
from loomcast.runtime import log, run_concurrently
from loomcast.sources import files

VERSION_FOLDERS = "v[0-9]*-{whole,added,changed}-*"
MARKER = "_COMPLETE"
CSV_SCHEMA = "_schema.json"
FIT = "fit.json"

# Escape quotes by doubling and keep surrounding whitespace, so strings round-trip and spreadsheets can read them.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class VersionKind(IntEnum):
    """The type of a version: appended rows, upserted rows or a full snapshot.

    A compacted snapshot has the same number as the last delta it includes, and sorts after that delta.
    """

    ADDED = 0
    CHANGED = 1
    WHOLE = 2


@dataclass(frozen=True, order=True)
class Version:
    number: int
    kind: VersionKind
    folder: str


def list_active_versions(spark: SparkSession, location: str) -> list[Version]:
    """Return the latest committed snapshot at a location and the committed versions after it, oldest first."""
    committed_versions = []
    for marker in files.glob_paths(spark, location, f"{VERSION_FOLDERS}/{MARKER}"):
        folder = posixpath.dirname(marker)
        number, kind, _ = posixpath.basename(folder).split("-")
        committed_versions.append(
            Version(int(number[1:]), VersionKind[kind.upper()], folder)
        )
    latest_snapshot = max(
        (
            version
            for version in committed_versions
            if version.kind is VersionKind.WHOLE
        ),
        default=None,
    )
    return sorted(
        version
        for version in committed_versions
        if latest_snapshot and version >= latest_snapshot
    )


def get_current_folder(spark: SparkSession, location: str) -> str | None:
    """Return the current folder of a snapshot-only output, or None if nothing was published at the location."""
    active_versions = list_active_versions(spark, location)
    return active_versions[0].folder if active_versions else None


def publish(
    spark: SparkSession,
    location: str,
    write: Callable[[str], Any],
    number: int | None = None,
    kind: VersionKind = VersionKind.WHOLE,
) -> str:
    """Call `write` on a new folder, commit the folder as the location's next version, and return its path.

    The first version is always a full snapshot, regardless of `kind`. Assumes one writer per location at a time.
    """
    active_versions = list_active_versions(spark, location)
    if number is None:
        number = active_versions[-1].number + 1 if active_versions else 0
    kind = kind if active_versions else VersionKind.WHOLE
    folder = files.join(
        location, f"v{number:08d}-{kind.name.lower()}-{uuid.uuid4().hex[:12]}"
    )
    write(folder)
    files.write_text(spark, files.join(folder, MARKER), "")
    log.info("Wrote %s", folder)
    return folder


def write_table(df: DataFrame, location: str) -> DataFrame:
    """Publish `df` as Parquet, replacing the previous table, and return the stored table."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(
        publish(spark, location, df.write.parquet)
    )


def insert_new_rows(df: DataFrame, location: str, key: Sequence[str]) -> None:
    """Append the rows whose key is not yet in the Parquet table."""
    spark = df.sparkSession
    if active_versions := list_active_versions(spark, location):
        existing_df = spark.read.schema(df.schema).parquet(
            *(version.folder for version in active_versions)
        )
        df = df.join(existing_df, list(key), "left_anti").select(df.columns)
    publish(spark, location, df.write.parquet, kind=VersionKind.ADDED)


def export_csv(df: DataFrame, location: str) -> str:
    """Publish `df` as CSV files with a header and return their folder.

    Reading the files in name order preserves the row order of a sorted DataFrame.
    """
    spark = df.sparkSession

    def write(folder: str) -> None:
        df.write.options(**CSV_OPTIONS).csv(folder)
        files.write_text(spark, files.join(folder, CSV_SCHEMA), df.schema.json())

    return publish(spark, location, write)


def save_fit_artifacts(
    spark: SparkSession, location: str, values: dict[str, Any], **tables: DataFrame
) -> None:
    """Publish a fit's artifacts as a single version: fixed-size values, such as centroids, and lookup tables."""

    def write(folder: str) -> None:
        run_concurrently(
            spark,
            *(
                partial(df.write.parquet, files.join(folder, name))
                for name, df in tables.items()
            ),
        )
        manifest = {
            "values": values,
            "tables": {name: df.schema.jsonValue() for name, df in tables.items()},
        }
        files.write_text(
            spark,
            files.join(folder, FIT),
            json.dumps(manifest, default=lambda array: array.tolist()),
        )

    publish(spark, location, write)


def load_fit_artifacts(
    spark: SparkSession, location: str, what: str = "fit"
) -> tuple[dict[str, Any], dict[str, DataFrame]]:
    """Load the values and tables of a saved fit. Arrays are returned as lists."""
    folder = get_current_folder(spark, location)
    if folder is None or not files.exists(spark, files.join(folder, FIT)):
        raise InputError(f"Found no {what} at {location}.")
    manifest = json.loads(files.read_text(spark, files.join(folder, FIT)))
    if missing_tables := [
        name
        for name in manifest["tables"]
        if not files.exists(spark, files.join(folder, name))
    ]:
        raise InputError(
            f"The {what} at {location} is incomplete: it lacks {', '.join(missing_tables)}."
        )
    tables = {
        name: spark.read.schema(StructType.fromJson(schema)).parquet(
            files.join(folder, name)
        )
        for name, schema in manifest["tables"].items()
    }
    return manifest["values"], tables
