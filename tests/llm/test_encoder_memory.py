"""Tests that an encoder does not leak resources in a reused Python worker."""

import threading
from types import SimpleNamespace

import pyarrow as pa

from loomcast.llm.tokenizing import Encoder
from tests.llm.test_token_files import read_tokenizer_definition


def test_word_cache_thread_exits_when_encoder_is_deleted():
    encoder = Encoder(read_tokenizer_definition())
    threads = set()
    tokenizer = encoder._tokenizer

    def spy_encode_batch(*args, **kwargs):
        threads.add(threading.current_thread())
        return tokenizer.encode_batch_fast(*args, **kwargs)

    encoder._tokenizer = SimpleNamespace(encode_batch_fast=spy_encode_batch)
    token_ids, _ = encoder.encode(pa.array(["a few words"]))
    assert (
        token_ids.tolist()
        == tokenizer.encode("a few words", add_special_tokens=False).ids
    )
    (thread,) = threads
    assert thread is not threading.current_thread()
    del encoder
    thread.join(timeout=30)
    assert not thread.is_alive()
