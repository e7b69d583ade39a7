"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Similar documents are assigned to the same group, whose matrix row is the union of its members' shingles. A query's
overlap with that union is an upper bound on its overlap with any member, so members are compared only when the bound
meets the threshold. Grouping affects only how much work is pruned, never which matches are found.

The matrix is sparse: a shingle that occurs in only one group cannot produce a cross-group match. Candidates come from
prefix filtering. A query that may miss m shingles must share one of its m + 1 rarest with any qualifying group, so
only those *probe* the matrix, which keeps common boilerplate from generating candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomcast.errors import InputError
from loomcast.llm.arrays import (
    lengths_to_offsets,
    split_batches,
    unique_per_segment,
    mix64,
    is_run_start,
    concat_ranges,
    segment_sums,
)
from loomcast.llm.census import MESSAGE_SCHEMA, HashFrequencyCounter
from loomcast.llm.corpus import (
    ROW_KEY,
    SHARD_BYTES,
    select_keyed_texts,
    compute_shard_count,
    shard_id,
    exclude_rows,
)
from loomcast.llm.linking import (
    DIGEST_COLUMNS,
    MEMBER_COLUMNS,
    Group,
    assign_bounded_groups,
    compare_group_pairs,
    build_nodes,
    with_components,
)
from loomcast.llm.words import build_shingle_sets
from loomcast.llm.workspace import TempWorkspace, store
from loomcast.runtime import ensure_parallelism

SHINGLE_WORDS = 5
THRESHOLD = 0.75

SKETCH_SIZE = 9
MAX_GROUP_MEMBERS = 256
MAX_GROUP_SHINGLES = 2**19
MATMUL_BLOCK_COLUMNS = 4096

_GROUP_ARRAY_COLUMNS = [
    *MEMBER_COLUMNS,
    "n_shingles",
    "shingles",
    "holder_bits",
    "postings",
    "probes",
]


def find_jaccard_components(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    max_group_members: int = MAX_GROUP_MEMBERS,
) -> DataFrame:
    """Find connected components of documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Returns one row per input row with `doc_id`, `n_shingles`, `component_id` (the smallest id in its component) and
    `n_links` (the number of other rows it matches directly). Text is tokenized on ASCII whitespace, with A to Z
    lowercased. A text with fewer than `shingle_words` words has one shingle, and long texts are not truncated.

    Rows with a null id, null text or no words match nothing. Duplicate rows match like any other exact copies, and
    different texts that share an id are connected through that id. Empty input yields empty output.
    """
    labelled = _assign_components(
        documents, shingle_words, threshold, max_group_members
    )
    return labelled.select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Keep rows with a null id or the smallest id in their `find_jaccard_components` component, with all columns."""
    labelled = _assign_components(
        documents, shingle_words, threshold, MAX_GROUP_MEMBERS
    )
    return exclude_rows(
        documents,
        store(labelled.filter(F.col("id") != F.col("component_id")).select(ROW_KEY)),
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, threshold: float, max_group_members: int
) -> DataFrame:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise InputError(
            "Shingles need at least one word, and the threshold must be above 0 and at most 1."
        )
    similarity = _JaccardSimilarity(
        shingle_words, Fraction(threshold).limit_denominator(10_000)
    )
    texts = select_keyed_texts(documents)
    with TempWorkspace(documents.sparkSession) as workspace:
        signatures = workspace.store(
            _compute_signatures(ensure_parallelism(texts), shingle_words)
        )
        aggregates = [F.first(name).alias(name) for name in ("n_shingles", "sketch")]
        nodes = workspace.store(
            _with_blocking_keys(
                build_nodes(
                    signatures,
                    F.min_by("row_hash", "id").alias("row_hash"),
                    *aggregates,
                ),
                workspace,
            )
        )
        weight = F.greatest(
            "n_shingles", F.lit(MAX_GROUP_SHINGLES // max_group_members)
        )
        members = assign_bounded_groups(
            nodes, "theme", weight, MAX_GROUP_SHINGLES, workspace
        ).withColumn("row_id", F.col("node"))
        members = (
            members.join(texts, ROW_KEY)
            .dropDuplicates(ROW_KEY)
            .select("group", *MEMBER_COLUMNS, "text")
        )
        num_shards = compute_shard_count(nodes, F.col("n_shingles"), MAX_GROUP_SHINGLES)
        matrix = workspace.store(
            _build_token_group_matrix(workspace.store(members), num_shards, similarity)
        )
        links = compare_group_pairs(
            matrix.drop("postings", "probes"),
            _find_candidate_pairs(matrix),
            similarity.compare,
        )
        return store(
            with_components(
                signatures.drop("sketch"), nodes, workspace.store(links), workspace
            ).drop(*DIGEST_COLUMNS)
        )


def _compute_signatures(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each row's shingle count, 128-bit set digest and bottom-k sketch. Unmatchable rows get a null `digest`."""

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text", SHARD_BYTES):
            shingles, offsets = build_shingle_sets(chunk["text"], shingle_words)
            sketch_sizes = np.minimum(np.diff(offsets), SKETCH_SIZE)
            sketches = shingles[concat_ranges(offsets[:-1], sketch_sizes)].view(
                np.int64
            )
            yield pa.record_batch(
                {
                    "id": chunk["doc_id"],
                    **{name: chunk[name] for name in ROW_KEY},
                    "n_shingles": np.diff(offsets),
                    "digest": segment_sums(shingles, offsets).view(np.int64),
                    "second_digest": segment_sums(mix64(shingles), offsets).view(
                        np.int64
                    ),
                    "sketch": pa.ListArray.from_arrays(
                        lengths_to_offsets(sketch_sizes), sketches
                    ),
                }
            )

    scalar_fields = ", ".join(
        f"{name} long" for name in ["id", *ROW_KEY, "n_shingles", *DIGEST_COLUMNS]
    )
    is_matchable = F.col("id").isNotNull() & (F.col("n_shingles") > 0)
    signatures = texts.mapInArrow(
        compute_batch_signatures, f"{scalar_fields}, sketch array<long>"
    )
    return signatures.withColumn("digest", F.when(is_matchable, F.col("digest")))


def _with_blocking_keys(nodes: DataFrame, workspace: TempWorkspace) -> DataFrame:
    """Replace `sketch` with the blocking key `theme`, a shingle that is representative of most of the text.

    The key is the smallest sketch shingle whose frequency is close to the sketch's median. This skips a near-duplicate's
    own edits, which are rarer, and boilerplate, which is more common. Mostly unique texts fall back to their digest.
    """
    sketch_shingles = nodes.select(
        *DIGEST_COLUMNS, F.explode("sketch").alias("shingle")
    )
    shared_shingles = (
        sketch_shingles.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    by_freq_desc = F.sort_array(
        F.collect_list(F.struct("holders", "shingle")), asc=False
    )
    sketch_freqs = (
        sketch_shingles.join(workspace.store(shared_shingles), "shingle")
        .groupBy(DIGEST_COLUMNS)
        .agg(by_freq_desc.alias("shared"))
    )
    median_freq = F.get("shared", (F.size("sketch") / 2).cast("int"))["holders"]
    near_median = F.filter(
        "shared",
        lambda entry: entry["holders"].between(median_freq / 2, median_freq * 2),
    )
    blocking_key = F.coalesce(F.array_min(near_median["shingle"]), "digest")
    return (
        nodes.join(sketch_freqs, DIGEST_COLUMNS, "left")
        .withColumn("theme", blocking_key)
        .drop("sketch", "shared")
    )


def _build_token_group_matrix(
    members: DataFrame, num_shards: int, similarity: _JaccardSimilarity
) -> DataFrame:
    """Build one `_JaccardSimilarity.matrix_row` for each group with a member that could have a match."""
    shards = (
        members.withColumn("shard", shard_id("group", num_shards))
        .repartition("shard")
        .groupBy("shard")
    )
    counter = HashFrequencyCounter(num_shards)

    def sort_by_group(shard: pa.Table) -> tuple[pa.Table, np.ndarray]:
        shard = shard.sort_by("group")
        return shard, np.append(
            np.flatnonzero(is_run_start(shard["group"].to_numpy())), len(shard)
        )

    def request_frequencies(shard: pa.Table) -> pa.Table:
        shard, group_offsets = sort_by_group(shard)
        shingles, offsets = build_shingle_sets(shard["text"], similarity.shingle_words)
        return counter.ask(
            shard["shard"][0].as_py(),
            unique_per_segment(shingles, offsets[group_offsets])[0],
        )

    def build_rows(shard: pa.Table, responses: pa.Table) -> pa.Table:
        shard, group_offsets = sort_by_group(shard)
        shingles, offsets = build_shingle_sets(shard["text"], similarity.shingle_words)
        sizes = np.diff(offsets)
        group_freqs = counter.holders(responses, shingles)
        is_cross_group = segment_sums(
            group_freqs > 1, offsets
        ) >= similarity.least_overlap(sizes)
        candidate_groups = np.flatnonzero(
            (np.diff(group_offsets) > 1)
            | (segment_sums(is_cross_group, group_offsets) > 0)
        )
        columns = {name: shard[name].to_numpy() for name in MEMBER_COLUMNS} | {
            "n_shingles": sizes
        }
        rows = []
        for start, end in zip(
            group_offsets[candidate_groups], group_offsets[candidate_groups + 1]
        ):
            span = slice(offsets[start], offsets[end])
            row = similarity.matrix_row(
                shingles[span],
                group_freqs[span],
                sizes[start:end],
                is_cross_group[start:end],
            )
            rows.append(
                {name: values[start:end] for name, values in columns.items()} | row
            )
        arrays = {
            name: pa.array([row[name] for row in rows], pa.list_(pa.int64()))
            for name in _GROUP_ARRAY_COLUMNS
        }
        return pa.table(
            {"group": shard["group"].take(group_offsets[candidate_groups]), **arrays}
        )

    schema = ", ".join(
        ["group long", *(f"{name} array<long>" for name in _GROUP_ARRAY_COLUMNS)]
    )
    return shards.cogroup(
        counter.answer(shards.applyInArrow(request_frequencies, MESSAGE_SCHEMA))
    ).applyInArrow(build_rows, schema)


def _find_candidate_pairs(matrix: DataFrame) -> DataFrame:
    """Return group pairs whose probes hit each other's postings, a necessary condition for their members to match."""
    probes = matrix.select(
        F.col("group").alias("query"), F.explode("probes").alias("shingle")
    )
    postings = matrix.select("group", F.explode("postings").alias("shingle"))
    hits = probes.join(postings, "shingle").filter(F.col("query") != F.col("group"))
    is_forward = F.col("query") < F.col("group")
    pairs = hits.groupBy(
        F.least("query", "group").alias("one"),
        F.greatest("query", "group").alias("other"),
    )
    return (
        pairs.agg((F.bool_or(is_forward) & F.bool_or(~is_forward)).alias("mutual"))
        .filter("mutual")
        .drop("mutual")
    )


@dataclass(frozen=True)
class _JaccardSimilarity:
    """Jaccard similarity with a rational threshold, so that boundary cases are decided in exact integer arithmetic."""

    shingle_words: int
    threshold: Fraction

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def matrix_row(
        self,
        shingles: np.ndarray,
        group_freqs: np.ndarray,
        sizes: np.ndarray,
        is_cross_group: np.ndarray,
    ) -> Group:
        """Build a group's matrix row from its members' concatenated shingle sets and each shingle's group frequency.

        In the result, `shingles` is the union without shingles unique to one document, and `holder_bits` is a bitmap
        of the members that contain each. Members that share enough shingles with other groups to match there
        (`is_cross_group`) contribute those shingles as `postings`, and their rarest as `probes`.
        """
        shingles = shingles.view(np.int64)
        member_idx = np.repeat(np.arange(len(sizes)), sizes)
        union, column_idx, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        is_shared = counts > 1
        is_shared[column_idx[group_freqs > 1]] = True
        shared_mask = is_shared[column_idx]
        bitmap = np.zeros((is_shared.sum(), -(-len(sizes) // 64)), np.int64)
        np.bitwise_or.at(
            bitmap,
            (
                lengths_to_offsets(is_shared)[column_idx[shared_mask]],
                member_idx[shared_mask] // 64,
            ),
            1 << member_idx[shared_mask] % 64,
        )

        cross_group_idx = np.flatnonzero(is_cross_group[member_idx])
        rarest_first = cross_group_idx[
            np.lexsort((group_freqs[cross_group_idx], member_idx[cross_group_idx]))
        ]
        sizes = sizes[is_cross_group]
        probe_idx = rarest_first[
            concat_ranges(
                lengths_to_offsets(sizes)[:-1], sizes - self.least_overlap(sizes) + 1
            )
        ]
        return {
            "shingles": union[is_shared],
            "holder_bits": bitmap.ravel(),
            "postings": np.unique(
                shingles[cross_group_idx[group_freqs[cross_group_idx] > 1]]
            ),
            "probes": np.unique(shingles[probe_idx[group_freqs[probe_idx] > 1]]),
        }

    def compare(self, left: Group, right: Group) -> np.ndarray:
        """Prune members by their overlap with the other group's union, then match the rest on exact overlaps."""
        matches = np.zeros((len(left["node"]), len(right["node"])), bool)
        _, left_common, right_common = np.intersect1d(
            left["shingles"], right["shingles"], True, return_indices=True
        )
        rows = self._qualifying(left, left_common)
        columns = self._qualifying(right, right_common)
        if len(rows) and len(columns):
            blocks = zip(
                _iter_incidence_blocks(left, left_common),
                _iter_incidence_blocks(right, right_common),
            )
            overlap = sum(
                (left_block[:, rows].T @ right_block[:, columns]).astype(np.int64)
                for left_block, right_block in blocks
            )
            union_sizes = (
                left["n_shingles"][rows, None] + right["n_shingles"][columns] - overlap
            )
            matches[np.ix_(rows, columns)] = overlap >= self.least_overlap(union_sizes)
        return matches

    def _qualifying(self, group: Group, common_idx: np.ndarray) -> np.ndarray:
        upper_bound = sum(
            block.sum(axis=0).astype(np.int64)
            for block in _iter_incidence_blocks(group, common_idx)
        )
        return np.flatnonzero(upper_bound >= self.least_overlap(group["n_shingles"]))


def _iter_incidence_blocks(
    group: Group, shingle_idx: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield blocks of the shingle-by-member incidence matrix for the selected shingles."""
    num_members = len(group["node"])
    bitmap = group["holder_bits"].reshape(-1, -(-num_members // 64))
    for start in range(0, len(shingle_idx), MATMUL_BLOCK_COLUMNS):
        block = bitmap[shingle_idx[start : start + MATMUL_BLOCK_COLUMNS]].view(np.uint8)
        yield np.unpackbits(block, axis=1, count=num_members, bitorder="little").astype(
            np.float32
        )
