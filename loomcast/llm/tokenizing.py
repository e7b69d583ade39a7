"""Batch tokenization using the Hugging Face `tokenizers` library."""

from __future__ import annotations

import os
import re
import string
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from loomcast.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffer,
    is_run_start,
    slice_by_size,
)

KNOWN_BYTES = 32 * 2**20
CALL_BYTES = 2**16
STRING_BYTES = 2**10

# Byte-level vocabulary symbols for the space and for control byte 0x01, which is used as a separator between words.
_SPACE, _FENCE = "\u0120", "\u0101"


class Encoder:
    """Encodes valid UTF-8 texts to the same ids as tokenizing each text whole, without adding special tokens.

    A plain byte-level tokenizer never merges across the start of whitespace, or of punctuation that follows a word.
    Texts are split at those boundaries and only uncached parts are encoded. Other tokenizers receive whole texts.

    Most parts are a space followed by letters. The pre-tokenizer would not split those, so they go straight to the
    BPE model.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # A BPE model keeps a thread-local word cache that outlives the model. In a reused worker every task would
        # leak its cache, so encoding runs in a dedicated thread that exits with this encoder.
        self._thread = ThreadPoolExecutor(max_workers=1)
        self._borders = (
            _TokenBoundaries(self._tokenizer)
            if _is_plain_byte_level(self._tokenizer)
            else None
        )
        self._bare = (
            Tokenizer(self._tokenizer.model)
            if self._borders and self._borders.can_fence_words
            else None
        )
        self._known = pa.schema(
            {"part": pa.binary(), "ids": pa.large_list(pa.uint32())}
        ).empty_table()

    def encode(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, offsets = to_byte_buffer(texts)
        if self._borders is None:
            return self._encode_each(self._tokenizer, data, offsets)
        splits = np.sort(
            np.concatenate([offsets, self._borders.within(data)]), kind="stable"
        )
        parts = to_binary_array(data, splits).dictionary_encode()
        encoded = self._ids_of(parts.dictionary).take(parts.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(splits, offsets)],
        )

    def _ids_of(self, parts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of the given distinct parts, encoding only cache misses."""
        if self._known.nbytes > KNOWN_BYTES:
            self._known = self._known.filter(pc.is_in(self._known["part"], parts))
        # Arrow builds a hash table from the second argument, so that should be the smaller array.
        part_indices = pc.index_in(self._known["part"], parts).fill_null(-1).to_numpy()
        cache_indices = np.full(len(parts), -1)
        cache_indices[part_indices[part_indices >= 0]] = np.flatnonzero(
            part_indices >= 0
        )
        is_miss = cache_indices < 0
        is_word = np.zeros(len(parts), bool)
        if self._bare is not None:
            is_alpha = pc.ascii_is_alpha(
                pc.binary_replace_slice(parts, 0, 1, b"").view(pa.string())
            )
            is_word = pc.and_(pc.starts_with(parts, " "), is_alpha).to_numpy(
                zero_copy_only=False
            )
        for mask, encode in (
            (is_miss & is_word, self._encode_words),
            (is_miss & ~is_word, self._encode_parts),
        ):
            if len(misses := parts.filter(mask)):
                cache_indices[mask] = len(self._known) + np.arange(len(misses))
                self._known = pa.concat_tables(
                    [self._known, pa.table({"part": misses, "ids": encode(misses)})]
                )
        self._known = self._known.combine_chunks()
        return self._known["ids"].take(cache_indices).combine_chunks()

    def _encode_parts(self, parts: pa.Array) -> pa.LargeListArray:
        """Encode arbitrary parts, packing adjacent ones into a single string where they meet at a token boundary."""
        data, offsets = to_byte_buffer(parts)
        is_split = is_run_start(offsets // STRING_BYTES) | ~np.isin(
            offsets, self._borders.within(data), kind="table"
        )
        return self._by_part(
            self._encode_each(self._tokenizer, data, offsets[is_split])[0], offsets
        )

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode space-prefixed ASCII words, packing many per string with separators that block BPE merges."""
        data, offsets = to_byte_buffer(words)
        splits = np.append(
            offsets[:-1][is_run_start(offsets[:-1] // STRING_BYTES)], offsets[-1]
        )
        delimited = pc.replace_substring(
            to_binary_array(data, splits), " ", _FENCE + _SPACE
        )
        ids, _ = self._encode_each(self._bare, *to_byte_buffer(delimited))
        return self._by_part(ids[ids != self._bare.token_to_id(_FENCE)], offsets)

    def _by_part(self, ids: np.ndarray, offsets: np.ndarray) -> pa.LargeListArray:
        return pa.LargeListArray.from_arrays(
            np.searchsorted(
                lengths_to_offsets(self._borders.token_bytes[ids]), offsets
            ),
            ids,
        )

    def _encode_each(
        self, tokenizer: Tokenizer, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        strings = to_binary_array(data, offsets).view(pa.string())
        ids = [np.zeros(0, np.uint32)]
        lengths = []
        for rows in slice_by_size(offsets, CALL_BYTES):
            batch = strings[rows].to_pylist()
            encodings = self._thread.submit(
                tokenizer.encode_batch_fast, batch, add_special_tokens=False
            ).result()
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            lengths.extend(map(len, id_lists))
        return np.concatenate(ids), lengths_to_offsets(lengths)


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return the worker's cached encoder, so later tasks avoid reloading the tokenizer and re-encoding common parts."""
    return Encoder(definition)


class _TokenBoundaries:
    """Finds positions that no token of a plain byte-level tokenizer can span, and stores each token's byte length."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        vocabulary = tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.can_fence_words = (
            "".join(vocabulary).count(_FENCE) == 1 and not tokenizer.model.ignore_merges
        )
        self._between = np.zeros((256, 256), bool)
        self._between[0x21:, list(string.whitespace.encode())] = True
        alphanumeric = (string.ascii_letters + string.digits).encode()
        self._between[np.ix_(list(alphanumeric), list(string.punctuation.encode()))] = (
            True
        )
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            self.token_bytes[token_id] = len(token.content.encode())
            self.can_fence_words &= not re.fullmatch(
                f" ?[A-Za-z]*|{_SPACE}|{_FENCE}", token.content
            )
            for pair in pairwise(token.content.encode()):
                self._between[pair] = False
        unicode_spaces = [
            *filter(str.isspace, map(chr, range(0x80, 0x3001))),
            "\N{MONGOLIAN VOWEL SEPARATOR}",
        ]
        self._space_endings = [
            int.from_bytes(space.encode()[-2:], "big") for space in unicode_spaces
        ]

    def within(self, data: np.ndarray) -> np.ndarray:
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        boundaries = np.flatnonzero(self._between.ravel()[byte_pairs]) + 1
        return boundaries[
            ~np.isin(byte_pairs[boundaries - 2], self._space_endings, kind="table")
        ]


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )
