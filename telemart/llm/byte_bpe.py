"""Byte-level BPE encoding and decoding through a SentencePiece model made from a rank file.

A rank file lists a vocabulary's byte strings in the order in which merges made them. Written with one
character per byte and scored by their negative ranks, these are the pieces of a BPE model that merges
the same pairs in the same order. The model is serialised here, without training: identity
normalisation, no added spaces. Texts are split into words first and each word is encoded on its own.
"""

from __future__ import annotations

import base64
import os
import struct
from array import array
from functools import lru_cache
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from telemart.llm.pretokens import as_characters, words_of

CACHED_WORDS = 200_000
LONGEST_CACHED = 64  # characters
# Field numbers of the model format, and its codes for piece types and the kind of model.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE, SCORE, TYPE = 1, 2, 3
MODEL_TYPE, NAME, ADD_PREFIX, TRIM_SPACES, ESCAPE_SPACES = 3, 1, 3, 4, 5
UNKNOWN, BPE = 2, 2


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _bytes(field: int, value: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(value)) + value


def _float(field: int, value: float) -> bytes:
    return _varint(field << 3 | 5) + struct.pack("<f", value)


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file (base64 string and rank on each line) by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("ranks must be gapless from 0")
    return [ranks[i] for i in range(len(ranks))]


def serialized_model(tokens: list[bytes]) -> bytes:
    """A SentencePiece BPE model whose piece ids are the positions in ``tokens``; an unknown piece follows."""
    pieces = (_bytes(PIECE, as_characters(token).encode()) + _float(SCORE, -rank) for rank, token in enumerate(tokens))
    unknown = _bytes(PIECE, b"<unk>") + _float(SCORE, 0) + _number(TYPE, UNKNOWN)
    normalizer = _bytes(NAME, b"identity") + b"".join(_number(field, 0) for field in (ADD_PREFIX, TRIM_SPACES, ESCAPE_SPACES))
    return (
        b"".join(_bytes(PIECES, piece) for piece in chain(pieces, [unknown]))
        + _bytes(TRAINER, _number(MODEL_TYPE, BPE)) + _bytes(NORMALIZER, normalizer)
    )


class Encoder(dict):
    """Token ids of texts as 32-bit bytes, with the ids of frequent words remembered."""

    def __init__(self, path: str):
        super().__init__()
        tokens = read_ranks(path)
        self.whole = {token: rank for rank, token in enumerate(tokens)}
        self.model = SentencePieceProcessor(model_proto=serialized_model(tokens))

    def __missing__(self, word: str) -> bytes:
        data = word.encode()
        rank = self.whole.get(data)  # a word of the vocabulary is one token, whatever its merges
        ids = array("i", self.model.encode(as_characters(data)) if rank is None else [rank]).tobytes()
        if len(word) <= LONGEST_CACHED:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, words_of(text)))


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    return Encoder(path)


@lru_cache(maxsize=1)
def _tokens(path: str) -> list[bytes]:
    return read_ranks(path)


def _path(ranks: str | None) -> str:
    return ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_ids(text: Column, ranks: str | None = None) -> Column:
    """The token ids of a text (array of int); NULL and empty texts have none.

    ``ranks`` is the path of a rank file, by default ``byte_bpe_50k.tiktoken`` in the folder named by
    TOKENIZER_DIR; it must be readable on every executor. Strings that look like special tokens are
    ordinary text.
    """
    path = _path(ranks)

    def encode(texts: pa.Array) -> pa.Array:
        encoder = _encoder(path)
        ids = [encoder.encode(text.as_py() or "") for text in texts]
        ends = pa.array([0, *accumulate(len(i) // 4 for i in ids)], pa.int32())
        return pa.ListArray.from_arrays(ends, pa.Array.from_buffers(pa.int32(), ends[-1].as_py(), [None, pa.py_buffer(b"".join(ids))]))

    return F.arrow_udf(encode, "array<int>").asNondeterministic()(text)


def decoded_bytes(ids: Column, ranks: str | None = None) -> Column:
    """The bytes that token ids stand for; NULL for NULL. Unknown ids raise an error."""
    path = _path(ranks)

    def decode(lists: pa.Array) -> pa.Array:
        token = _tokens(path).__getitem__
        return pa.array([b"".join(map(token, ids.values.to_numpy().tolist())) if ids.is_valid else None for ids in lists], pa.binary())

    return F.arrow_udf(decode, "binary").asNondeterministic()(ids)
