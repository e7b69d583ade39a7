"""Merge-on-read Parquet tables that support upserts by key without a full rewrite."""

from __future__ import annotations

import json
import posixpath
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loomcast.errors import InputError
from loomcast.sources import files, outputs

CHANGES_BEFORE_COMPACTION = 16
ID_BUCKETS = 8
LAYOUT_FILE = "_layout.json"


@dataclass(frozen=True)
class KeyedTable:
    """A table stored as a full snapshot plus deltas. Each delta row supersedes all earlier rows with the same key.

    Snapshots are partitioned by season and by a hash bucket of the product id, where the key includes those columns.
    Lookups read only the partitions of the requested keys, and compaction rewrites only the changed partitions.

    A write with an explicit version number is skipped if the table has already reached that version. Streams pass
    their batch id, which makes writes idempotent when a batch is replayed after a failure.
    """

    spark: SparkSession
    location: str
    key: Sequence[str]

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> KeyedTable:
        """Open an existing table, reading its key columns from the layout file."""
        return cls(spark, location, cls(spark, location, ())._layout()["key"])

    def exists(self) -> bool:
        return bool(self._in_force())

    def has_reached(self, version_number: int | None) -> bool:
        return version_number is not None and any(
            version.number >= version_number for version in self._in_force()
        )

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._merged(lambda df: df)

    def read_matching(self, keys: DataFrame) -> DataFrame:
        """Return current rows matching `keys`, which holds the key's season and id columns, and optionally the rest."""
        distinct_keys_df = keys.distinct()
        return self._merged(
            lambda df: df.join(distinct_keys_df, keys.columns, "left_semi"),
            self._partitions_of(keys),
        )

    def replace(self, df: DataFrame, version_number: int | None = None) -> None:
        if not self.has_reached(version_number):
            self._publish_whole(df, version_number, {})

    def upsert(self, updates_df: DataFrame, version_number: int | None = None) -> None:
        """Upsert `updates_df`, which must have at most one row per key."""
        if not self.exists():
            self.replace(updates_df, version_number)
        elif not self.has_reached(version_number):
            outputs.publish(
                self.spark,
                self.location,
                updates_df.write.parquet,
                version_number,
                kind=outputs.VersionKind.CHANGED,
            )
            if len(self._in_force()) > CHANGES_BEFORE_COMPACTION:
                self.compact()

    def compact(self) -> None:
        """Merge the deltas into the affected partitions to keep reads cheap."""
        if deltas := self._in_force()[1:]:
            affected_partitions = self._partitions_of(
                self.spark.read.parquet(*(version.folder for version in deltas))
            )
            self._publish_whole(
                self._merged(lambda df: df, affected_partitions),
                deltas[-1].number,
                self._layout()["folders"],
            )

    def _partition(self) -> Column:
        partition_exprs = {
            "id_season": F.col("id_season"),
            "id": F.pmod(F.xxhash64("id"), F.lit(ID_BUCKETS)),
        }
        return F.concat_ws(
            "_",
            F.lit("p"),
            *(expr for name, expr in partition_exprs.items() if name in self.key),
        ).alias("part")

    def _partitions_of(self, df: DataFrame) -> set[str]:
        return {
            partition
            for (partition,) in df.select(self._partition()).distinct().collect()
        }

    def _publish_whole(
        self,
        df: DataFrame,
        version_number: int | None,
        existing_folders: Mapping[str, str],
    ) -> None:
        """Publish a snapshot that writes the partitions in `df` and references `existing_folders` for all others."""

        def write(folder: str) -> None:
            df.select("*", self._partition()).hint("rebalance", "part").write.parquet(
                folder, partitionBy="part"
            )
            folder_names = map(
                posixpath.basename, files.glob_paths(self.spark, folder, "part=*")
            )
            new_folders = {
                name.removeprefix("part="): files.join(posixpath.basename(folder), name)
                for name in folder_names
            }
            layout = {
                "key": list(self.key),
                "schema": df.schema.jsonValue(),
                "folders": {**existing_folders, **new_folders},
            }
            files.write_text(
                self.spark, files.join(folder, LAYOUT_FILE), json.dumps(layout)
            )

        outputs.publish(self.spark, self.location, write, version_number)

    def _merged(
        self,
        key_filter: Callable[[DataFrame], DataFrame],
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Merge the active versions into one DataFrame. `key_filter` selects rows by key before the merge."""
        active_versions = self._in_force()
        layout = self._layout(active_versions)
        reader = self.spark.read.schema(StructType.fromJson(layout["schema"]))
        folders = (
            folder
            for partition, folder in layout["folders"].items()
            if partitions is None or partition in partitions
        )
        base_df = reader.parquet(
            *(files.join(self.location, folder) for folder in folders)
        )
        if len(active_versions) == 1:
            return key_filter(base_df).select(base_df.columns)
        delta_dfs = [
            reader.parquet(v.folder).withColumn("_version", F.lit(v.number))
            for v in active_versions[1:]
        ]
        latest_df = key_filter(reduce(DataFrame.unionByName, delta_dfs))
        unchanged_df = key_filter(base_df).join(
            latest_df.select(*self.key), list(self.key), "left_anti"
        )
        if len(delta_dfs) > 1:
            latest_df = latest_df.groupBy(*self.key).agg(
                F.max_by(F.struct(*base_df.columns), "_version").alias("row")
            )
            latest_df = latest_df.select("row.*")
        return unchanged_df.select(base_df.columns).unionByName(
            latest_df.select(base_df.columns)
        )

    def _layout(self, active_versions: Sequence[outputs.Version] = ()) -> dict:
        if not (active_versions := active_versions or self._in_force()):
            raise InputError(f"Found no table at {self.location}.")
        return json.loads(
            files.read_text(
                self.spark, files.join(active_versions[0].folder, LAYOUT_FILE)
            )
        )

    def _in_force(self) -> list[outputs.Version]:
        return outputs.list_active_versions(self.spark, self.location)
