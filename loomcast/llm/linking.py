"""Shared similarity join steps: exact deduplication, size-bounded grouping, comparison and connected components.

Exact duplicates collapse into one *node*. Nodes are assigned to groups, and each group pair is compared within a single
task. A comparison emits only a match count and a local root per matched node, so matching pairs are never listed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomcast.llm.workspace import TempWorkspace

DIGEST_COLUMNS = ["digest", "second_digest"]
MEMBER_COLUMNS = ["node", "digest", "copies"]

Group = dict[str, np.ndarray]
Comparison = Callable[[Group, Group], np.ndarray]


def build_nodes(rows: DataFrame, *aggregates: Column) -> DataFrame:
    """Deduplicate on `DIGEST_COLUMNS`, skipping null digests, into `node` (smallest `id`), `copies` and `aggregates`."""
    by_digest = rows.filter(F.col("digest").isNotNull()).groupBy(DIGEST_COLUMNS)
    return by_digest.agg(
        F.min("id").alias("node"), F.count("*").alias("copies"), *aggregates
    )


def assign_bounded_groups(
    nodes: DataFrame,
    blocking_key: str,
    weight: Column,
    capacity: int,
    workspace: TempWorkspace,
) -> DataFrame:
    """Assign a `group` per `blocking_key` value, salting keys whose total weight exceeds `capacity` to split them."""
    salt_counts = (
        nodes.groupBy(blocking_key)
        .agg(F.ceil(F.sum(weight) / capacity).alias("parts"))
        .filter(F.col("parts") > 1)
    )
    group_id = F.xxhash64(blocking_key, F.pmod("digest", "parts"))
    return (
        nodes.join(workspace.store(salt_counts), blocking_key, "left")
        .withColumn("group", group_id)
        .drop(blocking_key, "parts")
    )


def compare_group_pairs(
    groups: DataFrame, pairs: DataFrame, compare: Comparison
) -> DataFrame:
    """Compare each group with itself, and each of the distinct unordered `pairs` (columns `one` and `other`).

    Apart from `group`, all columns of `groups` must be arrays, and must include `MEMBER_COLUMNS`. `compare` takes two
    groups and returns a boolean match matrix. The result has `node`, `digest`, `links` and `root` per group pair.
    """
    self_pairs = groups.filter(F.size("node") > 1).select(
        F.col("group").alias("one"), F.col("group").alias("other")
    )
    all_pairs = pairs.unionByName(self_pairs)
    array_columns = [name for name in groups.columns if name != "group"]
    for side in ("one", "other"):
        all_pairs = all_pairs.join(
            groups.select(
                F.col("group").alias(side),
                F.struct(array_columns).alias(f"{side}_group"),
            ),
            side,
        )

    def unpack(group: pa.StructScalar) -> Group:
        return {name: group[name].values.to_numpy() for name in array_columns}

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            self_pair_mask = batch["one"].to_numpy() == batch["other"].to_numpy()
            summaries = [np.zeros((4, 0), np.int64)]
            for left, right, is_self_pair in zip(
                map(unpack, batch["one_group"]),
                map(unpack, batch["other_group"]),
                self_pair_mask,
            ):
                summaries.extend(
                    _summarize_links(compare(left, right), left, right, is_self_pair)
                )
            yield pa.record_batch(
                dict(zip(("node", "digest", "links", "root"), np.hstack(summaries)))
            )

    return all_pairs.mapInArrow(
        compare_batches, "node long, digest long, links long, root long"
    )


def _summarize_links(
    matches: np.ndarray, left: Group, right: Group, is_self_pair: bool
) -> Iterator[np.ndarray]:
    """For each side of a group pair, yield its matched nodes with their matched row count and smallest reachable node."""
    if is_self_pair:
        np.fill_diagonal(matches, False)
    if not matches.any():
        return
    left_roots = left["node"]
    right_roots = right["node"]
    previous_roots = None
    while not np.array_equal(left_roots, previous_roots):
        previous_roots = left_roots
        right_roots = (
            left_roots
            if is_self_pair
            else _min_linked_node(matches.T, right_roots, left_roots)
        )
        left_roots = _min_linked_node(matches, left_roots, right_roots)
    sides = [(matches, left, right, left_roots), (matches.T, right, left, right_roots)]
    for matrix, group, other_group, roots in sides[: 1 if is_self_pair else 2]:
        link_counts = matrix @ other_group["copies"]
        yield np.stack([group["node"], group["digest"], link_counts, roots])[
            :, link_counts > 0
        ]


def _min_linked_node(
    matches: np.ndarray, row_roots: np.ndarray, column_roots: np.ndarray
) -> np.ndarray:
    return np.minimum(
        row_roots, np.where(matches, column_roots, row_roots[:, None]).min(axis=1)
    )


def connected_components(edges: DataFrame, workspace: TempWorkspace) -> DataFrame:
    """Reduce edges from a `node` to a smaller `root` to one edge per node, pointing to its component's smallest node.

    Each iteration redirects every edge to its root's smallest root (pointer jumping), then attaches each node's other
    roots to its smallest one. Only aggregations and joins are used, so no task collects a node's adjacency list. The
    number of iterations is logarithmic in the length of the longest chain.
    """
    edges = (
        edges.filter(F.col("node") > F.col("root")).select("node", "root").distinct()
    )
    while True:
        edges = workspace.store(edges)
        endpoints = edges.select("node", F.lit(1).alias("below")).union(
            edges.select("root", F.lit(0))
        )
        degrees = endpoints.groupBy("node").agg(
            F.max("below").alias("below"), F.count("*").alias("edges")
        )
        if degrees.filter((F.col("below") == 1) & (F.col("edges") > 1)).count() == 0:
            return edges
        parents = workspace.store(
            edges.groupBy("node").agg(F.min("root").alias("parent"))
        )
        shortcuts = edges.join(
            parents.withColumnRenamed("node", "root"), "root", "left"
        )
        shortcuts = shortcuts.select("node", F.coalesce("parent", "root").alias("root"))
        min_roots = shortcuts.groupBy("node").agg(F.min("root").alias("parent"))
        child = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
            F.col("root")
        )
        edges = (
            shortcuts.join(min_roots, "node")
            .select(child.alias("node"), F.col("parent").alias("root"))
            .distinct()
        )


def with_components(
    rows: DataFrame, nodes: DataFrame, links: DataFrame, workspace: TempWorkspace
) -> DataFrame:
    """Add `n_links` and `component_id` to the `build_nodes` input rows, given the stored `compare_group_pairs` output."""
    link_totals = links.groupBy("node", "digest").agg(F.sum("links").alias("links"))
    labelled_nodes = nodes.join(link_totals, ["node", "digest"], "left").join(
        connected_components(links, workspace), "node", "left"
    )
    n_links = F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0))
    labelled_rows = rows.join(
        labelled_nodes.select(*DIGEST_COLUMNS, "node", "copies", "links", "root"),
        DIGEST_COLUMNS,
        "left",
    )
    return labelled_rows.select(
        *rows.columns,
        n_links.alias("n_links"),
        F.coalesce("root", "node", "id").alias("component_id"),
    )
