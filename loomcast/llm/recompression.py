"""Substring deduplication using recompression: remove word sequences that occur in an earlier document.

Recompression shortens a text in rounds that alternate between replacing runs of one symbol and replacing adjacent
pairs with a new symbol. Each new symbol is the hash of what it replaces, so symbols are consistent across the corpus
without a shared dictionary, and all rounds run in one pass over a shard. Identical windows compress identically except
at their ends, so they share a *core* of high-level symbols. The job makes three passes over one shuffle of the texts:

1. hash each window's core and count the documents that contain each core;
2. verify candidates: for windows with a shared core, find the smallest doc_id that contains the whole window;
3. remove the words covered by windows that occur in an earlier document.
"""

from __future__ import annotations

from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomcast.errors import InputError
from loomcast.llm.arrays import (
    lengths_to_offsets,
    unique_per_segment,
    merge_spans,
    is_run_start,
    concat_ranges,
    make_span_hasher,
    segment_sums,
)
from loomcast.llm.census import (
    NO_OWNER_ID,
    MESSAGE_SCHEMA,
    HashFrequencyCounter,
    FingerprintOwnerIndex,
)
from loomcast.llm.corpus import (
    SHARD_BYTES,
    select_keyed_texts,
    compute_shard_count,
    shard_id,
)
from loomcast.llm.words import hash_words

WINDOW_WORDS = 13
ROUTING_HASH_BASE = 0xD6E8FEB86659FD93


def hash_window_cores(words: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Hash each window's core: its interior symbols at the last level where they cover at least half the window.

    Each round drops the symbol at either end of the interior if, based only on the window's own words, it could merge
    with a symbol outside. The remaining symbols compress identically wherever the window occurs.
    """
    cores = np.empty(len(starts), np.uint64)
    symbols = words
    offsets = np.arange(len(words) + 1)
    pending, left, right = np.arange(len(starts)), starts, starts + window
    for level in range(4 * window.bit_length()):
        if level % 2:
            is_pair_left = (symbols >> level // 2 & 1).astype(bool)
            is_group_start = np.ones(len(symbols), bool)
            is_group_start[1:] = is_pair_left[1:] | ~is_pair_left[:-1]
            drop_left = ~is_pair_left[left]
            drop_right = is_pair_left[right - 1]
        else:
            is_group_start = is_run_start(symbols)
            start, end = offsets[left], offsets[right]
            drop_left = (start == starts) | (
                words[start - 1] == words[offsets[left + 1] - 1]
            )
            drop_right = (end == starts + window) | (
                words.take(end, mode="clip") == words[offsets[right - 1]]
            )
        hash_spans = make_span_hasher(symbols)
        group_ids = np.cumsum(is_group_start) - 1
        splits = np.append(np.flatnonzero(is_group_start), len(symbols))
        inner_left, inner_right = (
            group_ids[left] + drop_left,
            group_ids[right - 1] + ~drop_right,
        )
        symbols = np.where(
            np.diff(splits) > 1,
            hash_spans(splits[:-1], splits[1:]),
            symbols[is_group_start],
        )
        offsets = offsets[splits]
        is_active = offsets[inner_right] - offsets[inner_left] >= max(window // 2, 1)
        cores[pending[~is_active]] = hash_spans(left[~is_active], right[~is_active])
        pending, starts, left, right = (
            values[is_active] for values in (pending, starts, inner_left, inner_right)
        )
    cores[pending] = make_span_hasher(symbols)(left, right)
    return cores


class _ShardWindows:
    """Sliding word windows over the documents in one shard."""

    def __init__(self, documents: pa.Table, size: int) -> None:
        self.documents, self.size = documents, size
        self.shard = documents["shard"][0].as_py()
        self.words, self.word_bounds = hash_words(documents["text"])
        self.counts = (np.diff(self.word_bounds) - size + 1).clip(0)
        self.starts = concat_ranges(self.word_bounds[:-1], self.counts)
        self.ids = np.repeat(
            documents["doc_id"].fill_null(NO_OWNER_ID).to_numpy(), self.counts
        )

    def cores(self) -> np.ndarray:
        return hash_window_cores(self.words, self.starts, self.size)

    def fingerprints(self, starts: np.ndarray) -> np.ndarray:
        return make_span_hasher(self.words)(starts, starts + self.size)

    def routes(self, starts: np.ndarray) -> np.ndarray:
        return make_span_hasher(self.words, ROUTING_HASH_BASE)(
            starts, starts + self.size
        )

    def without(self, starts: np.ndarray) -> pa.Table:
        """Return the documents after removing the words covered by the windows that begin at `starts`."""
        span_starts, span_ends = merge_spans(starts, starts + self.size)
        keep_mask = np.ones(len(self.words), bool)
        keep_mask[concat_ranges(span_starts, span_ends - span_starts)] = False
        texts = self.documents["text"].cast(pa.large_binary()).to_pylist()
        cleaned_texts = [
            b" ".join(compress(text.split(), keep_mask[start:end].tobytes()))
            for text, (start, end) in zip(texts, pairwise(self.word_bounds))
        ]
        return pa.table(
            {
                "doc_id": self.documents["doc_id"],
                "n_words": np.diff(self.word_bounds),
                "n_removed": segment_sums(~keep_mask, self.word_bounds),
                "text": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
            }
        )


def remove_repeated_windows(
    documents: DataFrame, window: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller `doc_id`.

    Returns one row per input row with `doc_id`, `n_words`, `n_removed` and `text` (the remaining words joined by single
    spaces). Words are split on ASCII whitespace and compared without normalization. Windows are matched against the
    original input, before any removal.

    Null texts have no words, and texts shorter than a window lose none. Long texts are never truncated. Rows with the
    same id are not deduplicated against each other, and null ids sort last. Empty input produces empty output.
    """
    if window < 1:
        raise InputError("A window needs at least one word.")
    texts = select_keyed_texts(documents)
    num_shards = compute_shard_count(texts, F.octet_length("text"), shard_bytes)
    sharded = texts.select(
        "doc_id", "text", shard_id("row_hash", num_shards).alias("shard")
    ).repartition("shard")
    shards = sharded.groupBy("shard")
    core_counter = HashFrequencyCounter(num_shards)
    owner_index = FingerprintOwnerIndex(num_shards)

    def request_core_counts(shard: pa.Table) -> pa.Table:
        windows = _ShardWindows(shard, window)
        return core_counter.ask(
            windows.shard,
            unique_per_segment(windows.cores(), lengths_to_offsets(windows.counts))[0],
        )

    def request_owners(shard: pa.Table, responses: pa.Table) -> pa.Table:
        windows = _ShardWindows(shard, window)
        is_candidate = core_counter.holders(responses, windows.cores()) > 1
        starts = windows.starts[is_candidate]
        doc_ids = windows.ids[is_candidate]
        return owner_index.ask(
            windows.shard, windows.fingerprints(starts), windows.routes(starts), doc_ids
        )

    def deduplicate(shard: pa.Table, responses: pa.Table) -> pa.Table:
        windows = _ShardWindows(shard, window)
        owner_ids = owner_index.owners(responses, windows.fingerprints(windows.starts))
        return windows.without(windows.starts[owner_ids < windows.ids])

    core_counts = core_counter.answer(
        shards.applyInArrow(request_core_counts, MESSAGE_SCHEMA)
    )
    window_owners = owner_index.answer(
        shards.cogroup(core_counts).applyInArrow(request_owners, MESSAGE_SCHEMA)
    )
    return shards.cogroup(window_owners).applyInArrow(
        deduplicate, "doc_id long, n_words long, n_removed long, text string"
    )
