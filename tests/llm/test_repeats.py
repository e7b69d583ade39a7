"""Tests for word- and byte-level substring deduplication against references that index every window."""

import random
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loomcast.errors import InputError
from loomcast.llm import bwt, queries
from loomcast.llm.arrays import to_byte_buffer, mix64
from loomcast.llm.byte_repeats import remove_repeated_bytes
from loomcast.llm.recompression import remove_repeated_windows, hash_window_cores
from loomcast.llm.words import hash_words
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    edge_case_rows,
    reference_byte_removal,
    reference_window_removal,
    random_words,
    assert_rows_equal,
    split_words,
)
from tests.support import read_rows


def make_shared_passage_rows():
    """Return random documents, a third of which contain a shared passage, plus edited copies of one other text."""
    passage = random_words("passage", 55)
    original = random_words("original", 300)
    texts = [
        random_words(n, 30) + passage * (n % 3 == 0) + random_words(-n - 1, n % 40)
        for n in range(90)
    ]
    texts += [apply_random_edits(original, n, n) for n in range(12)]
    doc_ids = random.Random(1).sample(range(1000), len(texts))
    return [(doc_id, " ".join(words)) for doc_id, words in zip(doc_ids, texts)]


def collect_byte_results(df):
    return Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept))
        for r in df.collect()
    )


@given(
    st.lists(
        st.text("aB \t\n\x0b\x1cé\x00", max_size=20)
        | st.text("xy", min_size=30, max_size=36),
        max_size=6,
    )
)
@settings(deadline=None)
def test_word_hashes_are_consistent_and_collision_free(texts):
    hashes, offsets = hash_words(pa.array(["skipped", *texts])[1:])
    words = [word for text in texts for word in split_words(text)]
    assert np.diff(offsets).tolist() == [len(split_words(text)) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@pytest.mark.parametrize(
    "alphabet, window", [(1, 13), (2, 13), (2, 3), (3, 8), (5, 5), (2, 1)]
)
def test_window_core_hashes_are_independent_of_context(alphabet, window):
    word_hashes = mix64(
        np.random.default_rng(window)
        .integers(1, alphabet + 1, 40_000)
        .astype(np.uint64)
    )
    starts = np.arange(len(word_hashes) - window + 1)
    windows = [word_hashes[pos : pos + window].tobytes() for pos in starts]
    assert len(
        set(zip(windows, hash_window_cores(word_hashes, starts, window)))
    ) == len(set(windows))


def test_adjacent_windows_share_more_cores_as_window_size_grows():
    word_hashes = mix64(np.arange(1, 20_000, dtype=np.uint64))
    distinct_ratios = [
        len(set(hash_window_cores(word_hashes, np.arange(19_000), window))) / 19_000
        for window in (13, 100)
    ]
    assert distinct_ratios[0] < 0.8 and distinct_ratios[1] < 0.2


@pytest.mark.parametrize("window", [13, 2, 50])
def test_window_dedup_matches_reference(spark, window):
    rows = make_shared_passage_rows() + edge_case_rows()
    assert_rows_equal(
        remove_repeated_windows(create_documents_df(spark, rows), window),
        reference_window_removal(rows, window),
    )


def test_removes_only_full_windows_seen_in_earlier_documents(spark):
    rows = [(2, "x a b c y a b"), (1, "a b c q a b c"), (3, "A b c")]
    expected = [(2, 7, 3, "x y a b"), (1, 7, 0, "a b c q a b c"), (3, 3, 0, "A b c")]
    assert_rows_equal(
        remove_repeated_windows(create_documents_df(spark, rows), 3), expected
    )


def test_text_shuffle_is_reused_across_all_three_passes(spark, tiny_dir):
    deduped_df = remove_repeated_windows(queries.read(spark, tiny_dir, "documents"))
    deduped_df.collect()
    assert (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        == 2
    )


def test_substring_query_returns_digest_of_deduplicated_text(
    spark, sample_dir, sample_texts
):
    expected = [
        (*row[:3], sha256(row[3].encode()).hexdigest())
        for row in reference_window_removal(sample_texts)
    ]
    assert_rows_equal(queries.substring_dedup(spark, sample_dir), expected)


byte_strings = st.lists(st.sampled_from(b"\x00a\xff"), max_size=12).map(bytes)


@given(
    st.lists(st.lists(byte_strings, min_size=1, max_size=4), min_size=1, max_size=4),
    st.integers(1, 14),
)
@settings(deadline=None)
def test_merged_bwt_matches_naive_suffix_order_and_lcp(shards, depth):
    transforms = [bwt.transform(*to_byte_buffer(pa.array(shard))) for shard in shards]
    texts = [text for shard in shards for text in shard]
    suffixes = sorted(
        (text[pos:], text_idx, pos)
        for text_idx, text in enumerate(texts)
        for pos in range(len(text) + 1)
    )
    index = bwt.MergedIndex(transforms, depth)
    expected_lcp = [
        min(len(commonprefix([a[0], b[0]])), depth)
        for a, b in zip(suffixes, suffixes[1:])
    ]
    assert index.common.tolist() == [0, *expected_lcp]

    prefix_counts = Counter(
        suffix[:depth] for suffix, _, _ in suffixes if len(suffix) >= depth
    )
    expected_repeats = {
        (text_idx, len(suffix))
        for suffix, text_idx, _ in suffixes
        if prefix_counts[suffix[:depth]] > 1
    }
    assert set(zip(*index.repeats())) == expected_repeats

    merged_bwt = np.concatenate(transforms)[bwt.MergedIndex(transforms, 14).interleave]
    assert merged_bwt.tolist() == [
        texts[text_idx][pos - 1] + 1 if pos else 0 for _, text_idx, pos in suffixes
    ]


@pytest.mark.parametrize(
    "window, hot_bytes", [(200, 2**19), (200, 1500), (12, 100), (1, 2**19)]
)
def test_byte_dedup_matches_reference(spark, window, hot_bytes):
    rows = make_shared_passage_rows() + edge_case_rows()
    deduped_df = remove_repeated_bytes(
        create_documents_df(spark, rows), window, hot_bytes
    )
    assert collect_byte_results(deduped_df) == Counter(
        reference_byte_removal(rows, window)
    )


def test_byte_matches_do_not_cross_document_boundaries(spark):
    rows = [(1, "xxab"), (2, "cdyy"), (3, "abcd"), (4, "éé1éé"), (5, "zzzzz")]
    deduped_by_id = {
        row.doc_id: bytes(row.kept)
        for row in remove_repeated_bytes(create_documents_df(spark, rows), 4).collect()
    }
    assert deduped_by_id == {1: b"xxab", 2: b"cdyy", 3: b"abcd", 4: b"1", 5: b""}


def test_suffix_array_query_returns_digest_of_deduplicated_bytes(spark, tiny_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(tiny_dir, "documents")]
    expected = [
        (
            doc_id,
            num_bytes,
            num_bytes - len(deduped_bytes),
            len(spans),
            sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, num_bytes, spans, deduped_bytes in reference_byte_removal(rows)
    ]
    assert_rows_equal(queries.suffix_array_dedup(spark, tiny_dir), expected)


@pytest.mark.parametrize("remove", [remove_repeated_windows, remove_repeated_bytes])
def test_handles_empty_input_and_rejects_zero_window_size(spark, remove):
    assert remove(create_documents_df(spark, [])).collect() == []
    with pytest.raises(InputError):
        remove(create_documents_df(spark, []), 0)
