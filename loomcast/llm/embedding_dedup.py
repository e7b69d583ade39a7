"""Near-duplicate detection for embeddings, using spherical-cap filters for candidates and exact verification.

Each vector is list-decoded to find all filters that it passes. Vectors with the same best direction, as is typical of
near-duplicates, are assigned to groups of bounded size. Groups are joined on their members' filters, and each
candidate pair is compared once, regardless of how many filters it shares. This avoids shuffling vectors per filter
and double-counting links. Most filters match only one group; these are never materialized, because an aggregation
over packed keys drops them before the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomcast.errors import InputError
from loomcast.llm.arrays import lengths_to_offsets, slice_by_size
from loomcast.llm.cap_filters import CapFilters, normalize_rows
from loomcast.llm.census import MESSAGE_SCHEMA, HashCooccurrenceIndex
from loomcast.llm.corpus import compute_shard_count
from loomcast.llm.linking import (
    DIGEST_COLUMNS,
    MEMBER_COLUMNS,
    Group,
    assign_bounded_groups,
    compare_group_pairs,
    build_nodes,
    with_components,
)
from loomcast.llm.workspace import TempWorkspace, store
from loomcast.runtime import ensure_parallelism

THRESHOLD = 0.93
RECALL = 0.995
SEED = 42

MAX_GROUP_MEMBERS = 512
DECODE_BATCH_ROWS = 1024
VECTORS_PER_BUCKET = 8192


def find_embedding_components(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    seed: int = SEED,
    group_members: int = MAX_GROUP_MEMBERS,
) -> DataFrame:
    """Link rows (`vec_id`, `embedding`, `label`) with the same label and a cosine similarity of at least `threshold`.

    Returns one row per input row with `vec_id`, `n_links` (the number of other rows linked directly to it),
    `component_id` (the minimum ID in its connected component) and `kept` (whether that is the row's own ID). Pairs
    below the threshold are never linked. Pairs at the threshold are found with probability `recall`, more similar
    pairs with higher probability, and identical vectors always.

    A row is never linked if its ID or label is null, or if its vector is null, empty, all zeros or contains a null or
    non-finite value. Vectors of different lengths are never linked. Duplicate rows link like any identical vectors,
    and different vectors with the same ID are connected through that ID. Empty input produces an empty result.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise InputError(
            "The threshold must be above 0 and at most 1, and the recall between 0 and 1."
        )

    def compare_groups(left_group: Group, right_group: Group) -> np.ndarray:
        left, right = (
            normalize_rows(
                group["entries"].astype(float).reshape(len(group["node"]), -1)
            )
            for group in (left_group, right_group)
        )
        return left @ right.T >= threshold

    rows = _with_digests(embeddings)
    with TempWorkspace(embeddings.sparkSession) as workspace:
        row_metadata = workspace.store(
            rows.select(
                "id", *DIGEST_COLUMNS, "scope", F.size("vector").alias("dimension")
            )
        )
        scope_counts = (
            row_metadata.dropna(subset="digest")
            .groupBy("scope", "dimension")
            .agg(F.count_distinct("digest").alias("n"))
        )
        max_dimension, max_vectors = scope_counts.agg(
            F.max("dimension"), F.max("n")
        ).first()
        filters = CapFilters.tuned(
            max_dimension or 1, max_vectors or 1, threshold, recall, seed
        )
        groups = _materialize_groups(
            rows.dropna(subset="digest"), filters, group_members, workspace
        )
        links = workspace.store(
            compare_group_pairs(
                groups.drop("scope"),
                _find_candidate_pairs(groups, filters, workspace),
                compare_groups,
            )
        )
        components = store(
            with_components(
                row_metadata,
                workspace.store(build_nodes(row_metadata)),
                links,
                workspace,
            ).drop(*DIGEST_COLUMNS)
        )
    is_representative = F.col("id").eqNullSafe(F.col("component_id"))
    return components.select(
        F.col("id").alias("vec_id"),
        "n_links",
        "component_id",
        is_representative.alias("kept"),
    )


def _with_digests(embeddings: DataFrame) -> DataFrame:
    """Add the comparison `scope` (a hash of label and dimension) and digests. `digest` is null for unlinkable rows."""
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    has_id_and_label = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    can_link = has_id_and_label & is_finite & F.exists(vector, lambda x: x != 0)
    scope = F.xxhash64("label", F.size(vector))
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    return embeddings.select(
        F.col("vec_id").cast("long").alias("id"),
        F.when(can_link, F.xxhash64(scope, vector)).alias("digest"),
        F.xxhash64(vector, scope).alias("second_digest"),
        scope.alias("scope"),
        (F.col("embedding") if is_float32 else vector).alias("vector"),
    )


def _iter_unit_vector_blocks(
    flat_values: np.ndarray, lengths: np.ndarray, dimension: int
) -> Iterator[np.ndarray]:
    """Yield blocks of up to `DECODE_BATCH_ROWS` unit vectors from flattened values, zero-padded to `dimension`."""
    offsets = lengths_to_offsets(lengths)
    for start in range(0, len(lengths), DECODE_BATCH_ROWS):
        has_value = (
            np.arange(dimension) < lengths[start : start + DECODE_BATCH_ROWS, None]
        )
        block = np.zeros(has_value.shape)
        block[has_value] = flat_values[offsets[start] : offsets[start + len(block)]]
        yield normalize_rows(block)


def _blocking_key(filters: CapFilters) -> Column:
    """Return a hash of `scope` and the filter direction closest to `vector`."""

    @F.arrow_udf("array<long>")
    def best_codewords(vectors: pa.Array) -> pa.Array:
        codebook = filters.codebook(0)
        lengths = vectors.value_lengths().to_numpy()
        blocks = _iter_unit_vector_blocks(
            vectors.flatten().to_numpy(), lengths, filters.dimension
        )
        best_indices = np.vstack(
            [(unit_vectors @ codebook).argmax(axis=2).T for unit_vectors in blocks]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(best_indices) + 1) * filters.blocks, best_indices.ravel()
        )

    return F.xxhash64("scope", best_codewords("vector"))


def _materialize_groups(
    rows: DataFrame, filters: CapFilters, group_members: int, workspace: TempWorkspace
) -> DataFrame:
    """Materialize one row per group with its `scope` and flattened vectors (`entries`). No other copy is retained."""
    with TempWorkspace(rows.sparkSession) as staging:
        node_aggs = (F.first(name).alias(name) for name in ("scope", "theme", "vector"))
        nodes = staging.store(
            build_nodes(rows.withColumn("theme", _blocking_key(filters)), *node_aggs)
        )
        members = assign_bounded_groups(
            nodes, "theme", F.lit(1), group_members, staging
        )
        grouped = members.groupBy("group", "scope").agg(
            F.collect_list(F.struct(*MEMBER_COLUMNS, "vector")).alias("all")
        )
        columns = (F.col("all")[name].alias(name) for name in MEMBER_COLUMNS)
        return workspace.store(
            grouped.select(
                "group", "scope", *columns, F.flatten("all.vector").alias("entries")
            )
        )


def _get_matching_filters(
    groups: pa.RecordBatch, filters: CapFilters, codebooks: list
) -> tuple[np.ndarray, np.ndarray]:
    """Return scope-specific hashes of the filters that members pass, deduplicated per group, and their group IDs."""
    group_sizes = groups["node"].value_lengths().to_numpy()
    lengths = np.repeat(
        groups["entries"].value_lengths().to_numpy() // group_sizes, group_sizes
    )
    matches = []
    for block_index, unit_vectors in enumerate(
        _iter_unit_vector_blocks(
            groups["entries"].flatten().to_numpy(), lengths, filters.dimension
        )
    ):
        decoded = (
            filters.list_decode(unit_vectors, codebook, code_index)
            for code_index, codebook in enumerate(codebooks)
        )
        matches.extend(
            (block_index * DECODE_BATCH_ROWS + rows, filter_hashes)
            for rows, filter_hashes in decoded
        )
    member_indices, filter_hashes = map(np.concatenate, zip(*matches))
    group_ids, scopes = (
        np.repeat(groups[name].to_numpy(), group_sizes)[member_indices]
        for name in ("group", "scope")
    )
    unique_indices = np.unique(filter_hashes ^ group_ids, return_index=True)[1]
    # Keep each group's entries contiguous for better compression.
    unique_indices = unique_indices[np.argsort(member_indices[unique_indices])]
    return (filter_hashes ^ scopes)[unique_indices].view(np.uint64), group_ids[
        unique_indices
    ]


def _find_candidate_pairs(
    groups: DataFrame, filters: CapFilters, workspace: TempWorkspace
) -> DataFrame:
    """Return the distinct pairs of groups whose members pass a common filter."""
    cooccurrence_index = HashCooccurrenceIndex(
        compute_shard_count(groups, F.size("node"), VECTORS_PER_BUCKET)
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = [
            filters.codebook(code_index) for code_index in range(filters.codes)
        ]
        for batch in batches:
            for row_slice in slice_by_size(
                lengths_to_offsets(batch["node"].value_lengths().to_numpy()),
                VECTORS_PER_BUCKET,
            ):
                yield from cooccurrence_index.ask(
                    *_get_matching_filters(batch[row_slice], filters, codebooks)
                ).to_batches()

    shared_filters = workspace.store(
        cooccurrence_index.answer(
            ensure_parallelism(groups).mapInArrow(build_requests, MESSAGE_SCHEMA)
        )
    )
    left, right = (
        shared_filters.withColumnRenamed("holder", side) for side in ("one", "other")
    )
    return (
        left.join(right.hint("merge"), "place")
        .filter(F.col("one") < F.col("other"))
        .drop("place")
        .distinct()
    )
