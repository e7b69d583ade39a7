"""Exact substring deduplication at the byte level, using merged Burrows-Wheeler transforms (BWTs).

A corpus-wide merge would shuffle all suffixes once per symbol of depth. Instead, texts are split into pieces so that
identical windows land in the same *group* (see `pieces`), and each group is merged independently:

1. drop pieces whose anchor occurs once, as they can't repeat, and deduplicate identical pieces with a copy count;
2. partition each anchor's distinct pieces across the shards of its group, and compute the BWT of each shard;
3. merge each group's BWTs, and map the intervals with a long common prefix back to their pieces.

A hot anchor, with too many distinct pieces for one group, is split using longer anchors, so group size does not grow
with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomcast.errors import InputError
from loomcast.llm import bwt
from loomcast.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffer,
    split_batches,
    merge_spans,
)
from loomcast.llm.corpus import (
    ROW_KEY,
    SHARD_BYTES,
    select_keyed_texts,
    compute_shard_count,
    shard_id,
)
from loomcast.llm.pieces import TextChunker
from loomcast.llm.workspace import TempWorkspace, store
from loomcast.runtime import ensure_parallelism

WINDOW_BYTES = 200
MAX_WINDOW_BYTES = 2**14
GROUP_BYTES = 2**19
SHARDS_PER_GROUP = 4

_PIECE_KEY = ["anchor", "content"]


def remove_repeated_bytes(
    documents: DataFrame, window: int = WINDOW_BYTES, hot_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `window` bytes that occurs more than once in the corpus.

    Returns one row per input row with `doc_id`, `n_bytes`, `spans` (the maximal removed ranges, half-open) and `kept`
    (the remaining bytes, which may be cut mid-character). All occurrences are removed, including overlapping ones.
    Anchors with more than `hot_bytes` of distinct pieces are split further, which does not affect the result.

    Null text is treated as empty, and texts shorter than the window are unchanged. Long texts are never truncated.
    IDs do not affect matching, so null IDs are allowed and duplicate rows count as repeats of each other. Empty input
    produces an empty result.
    """
    if not 1 <= window <= MAX_WINDOW_BYTES:
        raise InputError(f"A window must have 1 to {MAX_WINDOW_BYTES} bytes.")
    texts = select_keyed_texts(documents).select(
        "doc_id", *ROW_KEY, F.col("text").cast("binary").alias("data")
    )
    with TempWorkspace(documents.sparkSession) as workspace:
        texts_with_counts = ensure_parallelism(texts).withColumn(
            "copies", F.lit(1).cast("long")
        )
        spans = _find_repeated_spans(
            texts_with_counts, TextChunker(window), hot_bytes, workspace
        )
        spans_by_text = store(
            spans.groupBy(ROW_KEY).agg(
                F.collect_set(F.struct("start", "end")).alias("spans")
            )
        )
    texts_with_spans = texts.join(spans_by_text, ROW_KEY, "left").select(
        "doc_id", "data", "spans"
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary"
    return texts_with_spans.mapInArrow(
        lambda batches: map(_remove_spans, split_batches(batches, "data", SHARD_BYTES)),
        schema,
    )


def _find_repeated_spans(
    texts: DataFrame, chunker: TextChunker, hot_bytes: int, workspace: TempWorkspace
) -> DataFrame:
    """Return (`start`, `end`) spans, keyed by `ROW_KEY`, that together cover all repeated windows in the texts."""
    pieces = workspace.store(chunker.cut(texts))
    repeated_anchors = (
        pieces.groupBy("anchor")
        .agg(F.sum("copies").alias("uses"))
        .filter(F.col("uses") > 1)
    )
    pieces = workspace.store(
        pieces.join(
            workspace.store(repeated_anchors.drop("uses")), "anchor", "left_semi"
        )
    )

    first_occurrence = [
        F.first(name).alias(name) for name in [*ROW_KEY, "start", "length", "lead"]
    ]
    distinct_pieces = workspace.store(
        pieces.groupBy(_PIECE_KEY).agg(
            F.sum("copies").alias("copies"), *first_occurrence
        )
    )
    anchor_stats = distinct_pieces.groupBy("anchor").agg(
        F.count("*").alias("kinds"), (F.sum("length") > hot_bytes).alias("is_hot")
    )
    candidates = workspace.store(
        _with_piece_bytes(
            distinct_pieces.join(
                workspace.store(anchor_stats.filter(F.col("kinds") > 1)), "anchor"
            ),
            texts,
        )
    )

    piece_spans = distinct_pieces.filter(F.col("copies") > 1).select(
        *_PIECE_KEY, F.lit(0).alias("from"), F.col("length").alias("to")
    )
    piece_spans = piece_spans.union(
        _find_repeats_in_pieces(candidates.filter(~F.col("is_hot")), chunker.window)
    )
    hot_pieces = candidates.filter("is_hot").withColumnsRenamed(
        dict(zip(_PIECE_KEY, ROW_KEY))
    )
    if not hot_pieces.isEmpty():
        piece_spans = piece_spans.union(
            _find_repeated_spans(hot_pieces, chunker.finer(), hot_bytes, workspace)
        )
    start = F.col("start") + F.col("from")
    end = F.col("start") + F.col("to")
    return pieces.join(workspace.store(piece_spans), _PIECE_KEY).select(
        *ROW_KEY, start.alias("start"), end.alias("end")
    )


def _with_piece_bytes(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach each piece's bytes as `data`. Each text is shuffled once, regardless of how many pieces it has."""
    passthrough_columns = [*_PIECE_KEY, "copies", "lead", "is_hot"]
    pieces_by_text = pieces.groupBy(ROW_KEY).agg(
        F.collect_list(F.struct("start", "length", *passthrough_columns)).alias(
            "pieces"
        )
    )

    def extract_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "data", SHARD_BYTES):
            (data, offsets), flat_pieces = (
                to_byte_buffer(chunk["data"]),
                chunk["pieces"].flatten(),
            )
            starts = (
                np.repeat(offsets[:-1], chunk["pieces"].value_lengths())
                + flat_pieces.field("start").to_numpy()
            )
            spans = zip(starts.tolist(), flat_pieces.field("length").to_pylist())
            contents = pa.array(
                [data[start : start + length].tobytes() for start, length in spans],
                pa.binary(),
            )
            yield pa.record_batch(
                {
                    **{name: flat_pieces.field(name) for name in passthrough_columns},
                    "data": contents,
                }
            )

    source_texts = (
        texts.select(*ROW_KEY, "data")
        .join(pieces_by_text, ROW_KEY)
        .dropDuplicates(ROW_KEY)
    )
    return source_texts.mapInArrow(
        extract_bytes,
        "anchor long, content long, copies long, lead int, is_hot boolean, data binary",
    )


def _find_repeats_in_pieces(pieces: DataFrame, window: int) -> DataFrame:
    """Compute each shard's BWT, merge the BWTs by group, and return the repeated spans within each piece."""

    def transform_shard(shard: pa.Table) -> pa.Table:
        data, offsets = to_byte_buffer(shard["data"])
        keys = {name: [shard[name].to_numpy()] for name in _PIECE_KEY}
        bwt_bytes = bwt.transform(data, offsets).tobytes()
        return pa.table(
            {
                "group": shard["group"][:1],
                **keys,
                "length": [np.diff(offsets)],
                "bwt": [bwt_bytes],
            }
        )

    def find_group_repeats(shards: pa.Table) -> pa.Table:
        columns = {
            name: shards[name].combine_chunks().flatten().to_numpy()
            for name in [*_PIECE_KEY, "length"]
        }
        index = bwt.MergedIndex(
            [
                np.frombuffer(shard, bwt.SYMBOL_DTYPE)
                for shard in shards["bwt"].to_pylist()
            ],
            window,
        )
        piece_indices, suffix_lengths = index.repeats()
        # Pad each piece by one position so that spans from adjacent pieces are not merged.
        offsets = lengths_to_offsets(columns["length"] + 1)
        starts = offsets[piece_indices + 1] - 1 - suffix_lengths
        starts, ends = merge_spans(starts, starts + window)
        piece_indices = np.searchsorted(offsets, starts, side="right") - 1
        spans = {
            "from": (starts - offsets[piece_indices]).astype(np.int32),
            "to": (ends - offsets[piece_indices]).astype(np.int32),
        }
        return pa.table(
            {**{name: columns[name][piece_indices] for name in _PIECE_KEY}, **spans}
        )

    num_groups = compute_shard_count(pieces, F.length("data"), GROUP_BYTES)
    partition_columns = {
        "group": shard_id("anchor", num_groups),
        "shard": shard_id("content", SHARDS_PER_GROUP),
    }
    shards = (
        pieces.select(*_PIECE_KEY, "data")
        .withColumns(partition_columns)
        .groupBy("group", "shard")
    )
    schema = "group int, anchor array<long>, content array<long>, length array<long>, bwt binary"
    transforms = shards.applyInArrow(transform_shard, schema)
    return transforms.groupBy("group").applyInArrow(
        find_group_repeats, "anchor long, content long, from int, to int"
    )


def _remove_spans(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Merge each text's spans and remove the bytes they cover."""
    texts = chunk["data"].to_pylist()
    removed_spans = [[] for _ in range(len(chunk))]
    original_sizes = [len(data) for data in texts]
    for row in np.flatnonzero(chunk["spans"].is_valid()):
        spans = chunk["spans"][row].values
        starts, ends = (
            bounds.tolist()
            for bounds in merge_spans(*(field.to_numpy() for field in spans.flatten()))
        )
        texts[row] = b"".join(
            texts[row][start:end] for start, end in zip([0, *ends], [*starts, None])
        )
        removed_spans[row] = list(zip(starts, ends))
    spans = pa.array(
        removed_spans, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    )
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_bytes": original_sizes,
            "spans": spans,
            "kept": texts,
        }
    )
