"""Block nested-loop join over tiles of bounded size, where matches are aggregated locally within each tile."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from loomcast.runtime import SHUFFLE_PARTITIONS_SETTING, broadcast_if_small, materialize

TASKS_PER_CORE = 2

# Strides that map a tile's keys to a partition. Unlike a hash, these primes keep adjacent tiles in separate partitions.
_STRIDES = (1, 1009, 2003, 3001, 4001, 5003, 6007)


@dataclass(frozen=True)
class JoinSide:
    """A join input, salted into chunks of about `piece_rows` rows. Rows with the same `unit` value share a chunk."""

    rows: DataFrame
    unit: str
    piece_rows: int


def apply_to_tiles(
    probe_side: JoinSide,
    build_side: JoinSide,
    join_keys: Sequence[str],
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Call `kernel(probe_chunk, build_chunk)` on each tile: a pair of chunks, one per side, with the same join key.

    Keys are counted first and salted according to their row counts, so a hot key is split into many tiles and a key
    present on only one side is not shuffled. With empty `join_keys`, this is a cross join. Row pairs are never
    materialized; the kernel returns a few rows per probe row.
    """
    join_keys = list(join_keys)
    add_salt_counts = _build_salt_count_transform(
        {"_probe_pieces": probe_side, "_stock_pieces": build_side}, join_keys
    )
    tile_keys = [*join_keys, "_probe_piece", "_stock_piece"]
    spark = probe_side.rows.sparkSession
    # Tiles are compute-heavy for their size, so fix the partition count rather than leave it to adaptive coalescing.
    num_partitions = max(
        int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)),
        TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )

    def group_by_tile(side: JoinSide, prefix: str, other_prefix: str) -> GroupedData:
        # Aliasing assigns new expression IDs, which cogroup needs when both sides derive from the same DataFrame.
        salted_df = add_salt_counts(side.rows).select(
            *(F.col(name).alias(name) for name in side.rows.columns),
            F.pmod(F.xxhash64(side.unit), F.col(f"{prefix}_pieces")).alias(
                f"{prefix}_piece"
            ),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_prefix}_pieces") - 1)).alias(
                f"{other_prefix}_piece"
            ),
        )
        partition_id = F.pmod(
            sum(
                F.pmod(key, F.lit(num_partitions)) * stride
                for key, stride in zip(tile_keys, _STRIDES)
            ),
            F.lit(num_partitions),
        )
        return (
            salted_df.withColumn("_task", partition_id.cast("int"))
            .repartitionById(num_partitions, "_task")
            .groupBy("_task", *tile_keys)
        )

    tiles = group_by_tile(probe_side, "_probe", "_stock").cogroup(
        group_by_tile(build_side, "_stock", "_probe")
    )
    return tiles.applyInArrow(lambda left, right: kernel(left, right), schema)


def _build_salt_count_transform(
    sides: dict[str, JoinSide], join_keys: list[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds each side's salt count (number of chunks) for the row's join key."""
    if not join_keys:
        literal_counts = {
            name: F.lit(side.rows.count() // side.piece_rows + 1)
            for name, side in sides.items()
        }
        return lambda df: df.withColumns(literal_counts)
    left_counts_df, right_counts_df = (
        side.rows.groupBy(*join_keys).agg(
            F.ceil(F.count("*") / side.piece_rows).alias(name)
        )
        for name, side in sides.items()
    )
    salt_counts_df = broadcast_if_small(
        materialize(left_counts_df.join(right_counts_df, join_keys))
    )
    return lambda df: df.join(salt_counts_df, join_keys)
