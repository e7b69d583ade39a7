"""Split texts into overlapping chunks so that identical windows always fall in chunks with the same anchor.

A window's anchor is its minimizer: the substring, one third of the window long, with the smallest hash. Adjacent
windows usually share an anchor, and each run of such windows forms a chunk. Every window starts in exactly one chunk.
`lead` is the anchor's offset in the chunk's first window; the offset decreases by one with each subsequent window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from loomcast.llm.arrays import (
    to_byte_buffer,
    split_batches,
    mix64,
    is_run_start,
    concat_ranges,
    make_span_hasher,
)
from loomcast.llm.corpus import ROW_KEY, SHARD_BYTES

WINDOWS_PER_SCAN = 2**16
POSITION_BITS = 24

_SCHEMA = "row_id long, row_hash long, copies long, start int, length int, lead int, anchor long, content long"


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    raw = data.tobytes()
    spans = zip(starts.tolist(), ends.tolist())
    return np.fromiter(
        (xxhash.xxh3_64_intdigest(raw[start:end]) for start, end in spans),
        np.uint64,
        len(starts),
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


@dataclass(frozen=True)
class TextChunker:
    """Splits whole texts into chunks or, if `band` is set, re-splits chunks whose anchors are too frequent.

    Anchor offsets are bucketed into bands of `band` values. Windows in the same band share a substring longer than the
    anchor, which becomes their new anchor. With `band=1` it is the whole window, so distinct chunks never share one.
    """

    window: int
    band: int | None = None

    @property
    def _anchor_bytes(self) -> int:
        return max(self.window // 3, 1)

    @property
    def _leads(self) -> int:
        return self.window - self._anchor_bytes + 1

    def finer(self) -> TextChunker:
        return TextChunker(self.window, 1 if self.band else math.isqrt(self._leads))

    def cut(self, texts: DataFrame) -> DataFrame:
        """Split the binary column `data` into chunks and return each one's position, `anchor` and `content` hash."""

        def chunk_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "data", SHARD_BYTES):
                data, offsets = to_byte_buffer(batch["data"])
                chunks = (
                    self._by_band(batch, data, offsets)
                    if self.band
                    else self._by_anchor(data, offsets)
                )
                rows, starts, ends, leads, anchors = chunks
                yield pa.record_batch(
                    {
                        **{
                            name: batch[name].take(rows)
                            for name in [*ROW_KEY, "copies"]
                        },
                        "start": (starts - offsets[rows]).astype(np.int32),
                        "length": (ends - starts).astype(np.int32),
                        "lead": leads.astype(np.int32),
                        "anchor": anchors.view(np.int64),
                        "content": _hash_spans(data, starts, ends).view(np.int64),
                    }
                )

        return texts.mapInArrow(chunk_batches, _SCHEMA)

    def _anchor_changes(self, data: np.ndarray) -> np.ndarray:
        """Return a 3 x N array: the window starts where the anchor changes, the new anchor's position, and its hash."""
        results = [np.zeros((3, 0), np.int64)]
        for start in range(0, len(data) - self.window + 1, WINDOWS_PER_SCAN):
            block = data[start : start + WINDOWS_PER_SCAN + self.window - 1]
            hashes = make_span_hasher(block)(
                slice(len(block) - self._anchor_bytes + 1),
                slice(self._anchor_bytes, None),
            )
            sort_keys = hashes << POSITION_BITS | np.arange(
                len(hashes), dtype=np.uint64
            )
            min_keys = _sliding_minimum(sort_keys.view(np.int64), self._leads)
            changes = np.flatnonzero(is_run_start(min_keys))
            positions = min_keys[changes] & 2**POSITION_BITS - 1
            results.append(
                np.stack(
                    [
                        start + changes,
                        start + positions,
                        hashes[positions].view(np.int64),
                    ]
                )
            )
        changes = np.hstack(results)
        return changes[:, is_run_start(changes[1])]

    def _by_anchor(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        changes, positions, anchors = self._anchor_changes(data)
        starts = np.union1d(changes, offsets[:-1])
        rows = np.searchsorted(offsets[:-1], starts, side="right") - 1
        ends = np.minimum(
            np.append(starts[1:], len(data)) + self.window - 1, offsets[rows + 1]
        )
        valid = ends - starts >= self.window
        change_idx = np.searchsorted(changes, starts[valid], side="right") - 1
        return (
            rows[valid],
            starts[valid],
            ends[valid],
            positions[change_idx] - starts[valid],
            anchors[change_idx],
        )

    def _by_band(
        self, batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        first_leads = batch["lead"].to_numpy()
        last_leads = first_leads - (np.diff(offsets) - self.window)
        band_counts = first_leads // self.band - last_leads // self.band + 1
        rows = np.repeat(np.arange(len(batch)), band_counts)
        low = concat_ranges(last_leads // self.band, band_counts) * self.band
        high = np.minimum(low + self.band, self._leads) - 1
        positions = offsets[rows] + first_leads[rows]
        anchors = _hash_spans(
            data, positions - low, positions - high + self.window
        ) ^ mix64(low.astype(np.uint64))
        leads = np.minimum(high, first_leads[rows])
        return (
            rows,
            positions - leads,
            positions - np.maximum(low, last_leads[rows]) + self.window,
            leads,
            anchors,
        )
