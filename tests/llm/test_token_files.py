"""Test token files with exact round trips and against the reference tokenizer applied to full texts."""

import os
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from loomcast.llm import pfor, queries
from loomcast.llm.token_files import (
    DEFAULT_TOKENIZER,
    read_token_files,
    read_token_range,
    write_token_files,
)
from loomcast.llm.tokenizing import Encoder
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    random_words,
    assert_rows_equal,
)
from tests.support import session_settings

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\xa0",
    "\x85",
    " ",
    "　",
    "\x1c",
    "'s",
    "'",
    "the",
    "é",
    "à",
    "7",
    ".",
]


def read_tokenizer_definition(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer_definition())


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    return Encoder(read_tokenizer_definition(request.param)), Tokenizer.from_str(
        read_tokenizer_definition(request.param)
    )


@given(
    st.integers(0, 700),
    st.integers(0, 32),
    st.sampled_from([0, 50, 90, 100]),
    st.integers(0, 2**32),
)
@settings(deadline=None)
def test_pfor_round_trips_full_and_partial_ranges(count, bits, percentile, seed):
    rng = np.random.default_rng(seed)
    values = rng.integers(0, 2**bits, count).astype(np.uint32)
    values[rng.random(count) < 0.03] = rng.integers(2**32)
    blocks, offsets = pfor.encode(values, percentile)
    start, end = sorted(rng.integers(0, count + 1, 2))
    assert pfor.decode(blocks, offsets, 0, count).tolist() == values.tolist()
    assert (
        pfor.decode(blocks, offsets, start, end).tolist() == values[start:end].tolist()
    )


def test_pfor_patches_outlier_without_increasing_bit_width():
    values = np.array([1000, 1001, 1002, 1003] * 64, np.uint32)
    values[5] = 1001 + (0x0102 << 2)
    blocks, offsets = pfor.encode(values)
    base = (1000).to_bytes(4, "little")
    packed = bytes([0b11100100] * 32)
    assert (
        blocks
        == base
        + bytes([2, 1, 2])
        + packed
        + bytes([5, 2, 1])
        + base
        + bytes([2, 0, 0])
        + packed
    )
    assert offsets.tolist() == [0, 42]


@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"])).map("".join)
        | st.text(),
        max_size=5,
    )
)
@settings(deadline=None, max_examples=300)
def test_encoding_deduplicated_segments_matches_encoding_full_texts(encoders, texts):
    encoder, reference_tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_token_files_contain_all_rows_in_id_order(spark, tmp_path, tokenizer):
    rows = edge_case_rows() + [
        (n * 37 % 101, " ".join(random_words(n, n))) for n in range(100)
    ]
    output_path = str(tmp_path / "tokens")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(create_documents_df(spark, rows), output_path, end_id=50256)
    stored = sorted(
        read_token_files(spark, output_path).collect(), key=lambda row: row.start
    )
    assert len(list(Path(output_path).glob("*.parquet"))) > 1
    assert [row.doc_id for row in stored] == [
        None,
        None,
        *sorted(n for n, _ in rows if n is not None),
    ]
    assert [row.start for row in stored] == list(
        accumulate((row.n_tokens for row in stored[:-1]), initial=0)
    )
    decoded = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored]
    assert all(ids[-1] == 50256 for _, ids in decoded)
    texts = sorted((str(doc_id), tokenizer.decode(ids[:-1])) for doc_id, ids in decoded)
    assert texts == sorted((str(doc_id), text or "") for doc_id, text in rows)
    chunks = sorted(read_token_range(spark, output_path, 777, 20_001).collect())
    assert len(chunks) > 1 and chunks[0].start == 777
    assert (
        b"".join(chunk.ids for chunk in chunks)
        == b"".join(row.ids for row in stored)[4 * 777 : 4 * 20_001]
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(create_documents_df(spark, rows), output_path)


def test_empty_corpus_round_trips(spark):
    assert (
        queries.write_and_digest_tokens(create_documents_df(spark, [])).collect() == []
    )


def test_token_query_matches_reference_on_sample_data(
    spark, sample_dir, sample_texts, tokenizer
):
    expected, start = [], 0
    for doc_id, text in sorted(sample_texts):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert_rows_equal(queries.token_output(spark, sample_dir), expected)
