"""Tests comparing byte-level BPE with tiktoken and the tokenizers library on full texts."""

import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from courtside.llm.byte_bpe import ID_TYPE, Encoder, decode, encode, load_vocabulary
from courtside.operators.frames import create_small_dataframe
from tests.llm.brute_force import json_tokenizer, rank_encoding, get_tokenizer_path
from tests.llm.corpus import documents, make_edge_case_rows, with_colliding_columns
from tests.support import assert_same_rows, collect_rows

EDGE_CASE_CHARACTERS = " \n\t\r\x0b\x1c\x85\xa0 ᠎  ​　'sdlàÅ1²!.,🏀"


@cache
def ranks():
    return load_vocabulary(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


@cache
def encoder():
    return Encoder(ranks())


def encode_to_lists(texts):
    ids, bounds = encoder().encode(pa.array(["sliced off", *texts])[1:])
    return [part.tolist() for part in np.split(ids, bounds[1:-1])]


def unpack_token_ids(binary):
    return np.frombuffer(binary, ID_TYPE).tolist()


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(EDGE_CASE_CHARACTERS) | st.text(), min_size=1, max_size=5))
def test_fragment_splitting_preserves_tokens(texts):
    assert encode_to_lists(texts) == rank_encoding().encode_ordinary_batch(texts)


def test_encoding_matches_tiktoken_across_unicode_planes():
    code_points = [
        *range(0x3100),
        *random.Random(0).sample(range(0xE000, 0x32400), 20_000),
    ]
    texts = [f"a{chr(code_point)}'s {chr(code_point)}1 " for code_point in code_points]
    assert encode_to_lists(texts) == rank_encoding().encode_ordinary_batch(texts)


def test_fragment_cache_eviction_preserves_tokens(monkeypatch):
    monkeypatch.setattr("courtside.llm.byte_bpe._REMEMBERED_BYTES", 200)
    for iteration in range(5):
        texts = [" ".join(f"w{i * iteration % 97}" for i in range(300))]
        assert encode_to_lists(texts) == rank_encoding().encode_ordinary_batch(texts)


def test_edge_case_rows_match_tiktoken_and_round_trip(spark):
    docs = with_colliding_columns(
        documents(spark, make_edge_case_rows()), "ids", "n_tokens", "decoded_bytes"
    )
    columns = (
        "doc_id",
        "text",
        "n_tokens",
        "ids",
        "decoded_bytes",
        "decoded_text",
        "result",
    )
    rows = collect_rows(decode(encode(docs, ranks()), ranks()), *columns)
    assert_same_rows([row[:2] for row in rows], make_edge_case_rows())
    for _, text, n_tokens, ids, *decoded, passthrough in rows:
        expected = rank_encoding().encode_ordinary(text or "")
        assert (n_tokens, unpack_token_ids(ids), passthrough) == (
            len(expected),
            expected,
            "result",
        )
        assert decoded == [(text or "").encode(), text or ""]


def test_offsets_match_tokenizers_library(spark):
    tokens = encode(
        documents(spark, make_edge_case_rows()),
        load_vocabulary(get_tokenizer_path("byte_bpe_50k.json")),
        offsets=True,
    )
    for text, ids, starts, ends in collect_rows(
        tokens, "text", "ids", "token_starts", "token_ends"
    ):
        expected = json_tokenizer().encode(text or "", add_special_tokens=False)
        assert (
            unpack_token_ids(ids),
            list(zip(unpack_token_ids(starts), unpack_token_ids(ends))),
        ) == (expected.ids, expected.offsets)


def test_partial_utf8_decodes_to_replacement_character_and_preserves_bytes(spark):
    ids = np.array(rank_encoding().encode_ordinary("a🏀"), ID_TYPE)
    pieces = create_small_dataframe(
        spark,
        [(0, ids[:-1].tobytes()), (1, ids[-1:].tobytes()), (2, None)],
        "turn int, ids binary",
    )
    byte_chunks, texts = zip(
        *collect_rows(
            decode(pieces, ranks()).orderBy("turn"), "decoded_bytes", "decoded_text"
        )
    )
    assert b"".join(byte_chunks).decode() == "a🏀"
    assert (texts[0], set(texts[1]), texts[2]) == ("a�", {"�"}, "")


def test_rejects_unknown_token_id_and_lossy_tokenizer(spark):
    with pytest.raises(PythonException, match="out of bounds"):
        decode(
            create_small_dataframe(spark, [(b"\xff\xff\xff\x00",)], "ids binary"),
            ranks(),
        ).collect()
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(get_tokenizer_path("word_bpe_49k.json"))
