"""Tests that plain words bypass the pre-tokenizer and still produce the same token IDs."""

from types import SimpleNamespace

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loomcast.llm import tokenizing
from loomcast.llm.tokenizing import Encoder
from tests.llm.test_token_files import read_tokenizer_definition


def test_only_splittable_segments_are_pre_tokenized():
    encoder = Encoder(read_tokenizer_definition())
    pre_tokenizer_inputs = []
    text = "Some unremarkable words and 3rd parties"
    tokenizer = encoder._tokenizer

    def spy_encode_batch(batch, **kwargs):
        pre_tokenizer_inputs.extend(batch)
        return tokenizer.encode_batch_fast(batch, **kwargs)

    encoder._tokenizer = SimpleNamespace(encode_batch_fast=spy_encode_batch)
    assert (
        encoder.encode(pa.array([text]))[0].tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )
    assert "".join(pre_tokenizer_inputs) == "Some 3rd"


@pytest.mark.parametrize("added", [[], ["markab"], [" unrem"]])
def test_added_tokens_and_control_bytes_match_tokenizer_ids(added):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    tokenizer.add_tokens(added)
    # The control bytes and the very long word are synthetic edge cases.
    text = "an unremarkable \x01 word\x01 isn't  caf\xe9 " + "ab" * 400 + " end"
    token_ids, _ = Encoder(tokenizer.to_str()).encode(pa.array([text]))
    assert token_ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("known_bytes", [0, tokenizing.KNOWN_BYTES])
def test_shared_encoder_is_reused_and_matches_tokenizer_ids(monkeypatch, known_bytes):
    monkeypatch.setattr(tokenizing, "KNOWN_BYTES", known_bytes)
    encoder = tokenizing.shared_encoder(read_tokenizer_definition())
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    for text in ("a few words", "", "more words, a few more", "nothing alike"):
        assert tokenizing.shared_encoder(read_tokenizer_definition()) is encoder
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )
