"""Read and write token files: a corpus's token ids in `doc_id` order, in patched frame-of-reference (PFOR) blocks.

Each task writes one `part` of the token stream as a series of segments containing whole documents. A segment stores
its `blocks` (see `pfor`), the `block_starts` index, its documents' `doc_ids` and `lengths`, and its `offset` within
the part. Segments are stored as rows of uncompressed Parquet files, so Spark's commit protocol makes the write atomic
on any file system, even when tasks are retried.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomcast.errors import InputError
from loomcast.llm import pfor
from loomcast.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    split_batches,
    slice_by_size,
)
from loomcast.llm.corpus import select_keyed_texts
from loomcast.llm.tokenizing import shared_encoder
from loomcast.operators.frames import create_small_df

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
END_ID = 0

ENCODE_BATCH_BYTES = 6 * 2**20
SEGMENT_TOKENS = 2**16
ROW_GROUP_BYTES = 16 * 2**20

_SEGMENT_SCHEMA = "offset long, n_tokens long, doc_ids array<long>, lengths array<long>, block_starts array<long>, blocks binary"


def write_token_files(
    documents: DataFrame,
    location: str,
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
    percentile: float = pfor.PERCENTILE,
) -> None:
    """Tokenize each text, append `end_id`, and write the token ids to `location`, which must not already exist.

    The tokenizer file is read on the driver and defaults to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`.

    A null or empty text produces only `end_id`, and long texts are never truncated. Null ids sort first. Rows with
    duplicate ids are all written, ordered by text hash. Empty input produces files with no segments.
    """
    if not 0 <= percentile <= 100:
        raise InputError("The percentile must lie between 0 and 100.")
    tokenizer_json = Path(tokenizer_file or _default_tokenizer_path()).read_text(
        encoding="utf-8"
    )

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part_offset = None, 0
        for batch in split_batches(batches, "text", ENCODE_BATCH_BYTES):
            encoder = encoder or shared_encoder(tokenizer_json)
            ids, offsets = encoder.encode(batch["text"])
            for rows in slice_by_size(
                offsets + np.arange(len(offsets)), SEGMENT_TOKENS
            ):
                doc_offsets = offsets[rows.start : rows.stop + 1]
                stream = np.insert(
                    ids[doc_offsets[0] : doc_offsets[-1]],
                    doc_offsets[1:] - doc_offsets[0],
                    end_id,
                )
                blocks, block_starts = pfor.encode(stream, percentile)
                yield pa.record_batch(
                    {
                        "offset": [part_offset],
                        "n_tokens": [len(stream)],
                        "doc_ids": pa.ListArray.from_arrays(
                            [0, len(doc_offsets) - 1], batch["doc_id"][rows]
                        ),
                        "lengths": [np.diff(doc_offsets) + 1],
                        "block_starts": [block_starts],
                        "blocks": [blocks],
                    }
                )
                part_offset += len(stream)

    sort_cols = ("doc_id", "row_hash")
    sorted_df = (
        select_keyed_texts(documents)
        .drop("row_id")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    texts = sorted_df.select("doc_id", F.make_valid_utf8("text").alias("text"))
    segments = texts.mapInArrow(encode_segments, _SEGMENT_SCHEMA).withColumn(
        "part", F.spark_partition_id()
    )
    segments.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
        location, compression="none"
    )


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (offset in the stream), `n_tokens` and `ids` (little-endian uint32)."""

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in (row for batch in batches for row in batch.to_struct_array()):
            offsets = lengths_to_offsets(segment["lengths"].values.to_numpy())
            yield pa.record_batch(
                {
                    "doc_id": segment["doc_ids"].values,
                    "start": segment["start"].as_py() + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(
                        _decode_segment(segment, 0, offsets[-1]), offsets
                    ),
                }
            )

    return _read_segments(spark, location).mapInArrow(
        decode_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, location: str, start: int, end: int
) -> DataFrame:
    """Read the tokens in `[start, end)` as runs of `ids` with their offsets. Only overlapping blocks are decoded."""

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in (row for batch in batches for row in batch.to_struct_array()):
            offset = segment["start"].as_py()
            ids = _decode_segment(
                segment,
                max(start - offset, 0),
                min(end - offset, segment["n_tokens"].as_py()),
            )
            yield pa.record_batch(
                {"start": [max(start, offset)], "ids": [ids.tobytes()]}
            )

    overlaps = (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)
    return (
        _read_segments(spark, location)
        .filter(overlaps)
        .mapInArrow(decode_range, "start long, ids binary")
    )


def _read_segments(spark: SparkSession, location: str) -> DataFrame:
    """Read the segments and add `start`, each segment's offset in the full token stream."""
    segments = spark.read.schema(f"{_SEGMENT_SCHEMA}, part int").parquet(location)
    part_sizes = sorted(segments.groupBy("part").agg(F.sum("n_tokens")).collect())
    starts = zip(
        (part for part, _ in part_sizes),
        lengths_to_offsets([size for _, size in part_sizes]).tolist(),
    )
    part_starts = create_small_df(spark, starts, "part int, part_start long")
    return segments.join(F.broadcast(part_starts), "part").withColumn(
        "start", F.col("part_start") + F.col("offset")
    )


def _decode_segment(segment: pa.StructScalar, start: int, end: int) -> np.ndarray:
    ids = pfor.decode(
        segment["blocks"].as_py(), segment["block_starts"].values.to_numpy(), start, end
    )
    return ids.astype("<u4", copy=False)


def _default_tokenizer_path() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        raise InputError(
            "Name a tokenizer file, or set TOKENIZER_DIR to the folder that holds the tokenizers."
        )
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
