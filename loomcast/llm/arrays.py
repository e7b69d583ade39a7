"""NumPy helpers for the ragged arrays that tasks work on: values laid end to end, cut by an array of `bounds`."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

HASH_BASE = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the constants of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def make_span_hasher(values: np.ndarray, base: int = HASH_BASE) -> Callable:
    """A function that hashes `values[start:end]` for arrays or slices of starts and ends, wherever the spans lie."""
    powers, inverses = (
        np.full(len(values), step, np.uint64).cumprod()
        for step in (base, pow(base, -1, 2**64))
    )
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers, out=sums[1:])
    return lambda starts, ends: mix64((sums[ends] - sums[starts]) * inverses[starts])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All of `start, start + 1, ...` for each start and length, end to end."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    totals = np.cumsum(values)
    return np.diff(np.concatenate([np.zeros(1, totals.dtype), totals])[bounds])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Marks each value that differs from the one before it."""
    opens = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=opens[1:])
    return opens


def unique_with_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values, and how often each occurs."""
    values = np.sort(values)
    starts = np.flatnonzero(is_run_start(values))
    return values[starts], np.diff(starts, append=len(values))


def unique_per_segment(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values of each part, and their bounds."""
    values = values.copy()
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    kept = is_run_start(values)
    kept[bounds[bounds < len(values)]] = True
    return values[kept], lengths_to_offsets(kept)[bounds]


def lookup_values(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: int
) -> np.ndarray:
    """The value of each wanted key."""
    if not len(keys):
        return np.full(len(wanted), default, values.dtype)
    order = np.argsort(keys)
    found = order[np.searchsorted(keys[order], wanted).clip(max=len(keys) - 1)]
    return np.where(keys[found] == wanted, values[found], default)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that half-open spans cover, in order. Spans that touch are merged."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > reach[:-1]
    return starts[opens], reach[np.roll(opens, -1)]


def to_byte_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column without nulls, and their bounds."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column with the raw bytes of each part."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def slice_by_size(bounds: np.ndarray, size: int) -> list[slice]:
    """Runs of whole parts that hold about `size` values each."""
    cuts = np.flatnonzero(is_run_start(bounds[:-1] // size)).tolist()
    return [slice(start, end) for start, end in pairwise([*cuts, len(bounds) - 1])]


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about `size` bytes in `column`, which bounds a task's memory."""
    for batch in batches:
        for rows in slice_by_size(to_byte_buffer(batch[column])[1], size):
            yield batch[rows]
