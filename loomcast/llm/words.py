"""Vectorized tokenization and shingling of texts into 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from loomcast.llm.arrays import (
    HASH_BASE,
    lengths_to_offsets,
    to_byte_buffer,
    unique_per_segment,
    mix64,
    concat_ranges,
    make_span_hasher,
)

LONG_WORD_BYTES = 32


def hash_words(
    texts: pa.Array | pa.ChunkedArray, fold_case: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return the word hashes and each text's offsets into them.

    `fold_case` lower-cases A to Z first.
    """
    data, offsets = to_byte_buffer(texts)
    in_word = (data != 0x20) & (data - 0x09 > 0x0D - 0x09)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    if fold_case:
        data = data | (data - ord("A") < 26).view(np.uint8) * 0x20
    return _hash_byte_ranges(data, starts, ends - starts), np.searchsorted(
        starts, offsets
    )


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash all byte ranges together, eight bytes per step. The rare long words are hashed individually."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    masks = np.array([2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)
    hashes = lengths.astype(np.uint64) * HASH_BASE
    for offset in range(0, LONG_WORD_BYTES, 8):
        active = np.flatnonzero(lengths > offset)
        chunks = (
            uint64_windows[starts[active] + offset]
            & masks[np.minimum(lengths[active] - offset, 8)]
        )
        hashes[active] = mix64(hashes[active] ^ chunks)
    for i in np.flatnonzero(lengths > LONG_WORD_BYTES):
        hashes[i] = xxhash.xxh3_64_intdigest(
            data[starts[i] : starts[i] + lengths[i]].tobytes()
        )
    return hashes


def build_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct hashes of lower-cased word shingles, and the per-text offsets.

    A text with fewer than `shingle_size` words has one shingle of all its words, and a text without words has none.
    """
    word_hashes, offsets = hash_words(texts, fold_case=True)
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    starts = concat_ranges(offsets[:-1], shingle_counts)
    shingles = make_span_hasher(word_hashes)(
        starts,
        starts + np.repeat(np.minimum(word_counts, shingle_size), shingle_counts),
    )
    return unique_per_segment(shingles, lengths_to_offsets(shingle_counts))
