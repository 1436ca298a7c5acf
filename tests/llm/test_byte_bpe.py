"""Ids against a reference encoder of the same vocabulary, and an exact round trip."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import tiktoken

from telemart.llm import byte_bpe as B
from telemart.llm.queries import token_round_trip

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no vocabulary")


@pytest.fixture(scope="module")
def reference():
    ranks = {token: rank for rank, token in enumerate(B.read_ranks(PATH))}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def codec():
    return B.Encoder(PATH)


def ids_of(codec, text):
    return memoryview(codec.encode(text)).cast("i").tolist()


def test_every_code_point_is_encoded_alike(codec, reference):
    points = [chr(c) for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    for i in range(0, len(points), 500):
        text = " a".join(points[i : i + 500])
        assert ids_of(codec, text) == reference.encode_ordinary(text)


def test_random_words_are_encoded_alike_and_decode_to_themselves(codec, reference):
    rng, tokens = random.Random(1), B.read_ranks(PATH)
    letters = "aeiourstnlm" * 4 + "bcdfgzßéñ漢😀'0123456789 \n\t.,-<|>"
    for _ in range(4000):
        text = "".join(rng.choices(letters, k=rng.randint(0, 40)))
        ids = ids_of(codec, text)
        assert ids == reference.encode_ordinary(text)
        assert b"".join(map(tokens.__getitem__, ids)) == text.encode()


def test_every_token_of_the_vocabulary_is_encoded_as_itself_or_as_the_reference_does(codec, reference):
    for token in B.read_ranks(PATH):
        try:
            text = token.decode()
        except UnicodeDecodeError:
            continue
        assert ids_of(codec, text) == reference.encode_ordinary(text)


def test_round_trip_of_a_table_with_odd_rows(spark, scratch, reference):
    texts = ["It's 12 o'clock.", None, "", "<|endoftext|>", "x" * 300_000 + " " * 1000, "same", "same"]
    rows = [(i, text, "clashing") for i, text in enumerate(texts)] + [(None, "no id", "")]
    spark.createDataFrame(rows, "doc_id long, text string, ids string").write.parquet(f"{scratch}/documents.parquet")
    got = {row.doc_id: row for row in token_round_trip(spark, scratch).collect()}
    for doc_id, text, _ in rows:
        ids = reference.encode_ordinary(text or "")
        assert got[doc_id].n_tokens == len(ids)
        assert got[doc_id].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert got[doc_id].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert token_round_trip(spark, scratch).count() == 0
