"""Packing tokenized documents, in order, into training sequences of bounded length.

Each task packs its own run of documents. Sequences may be cut at the end of a document at no cost,
at the end of a sentence for a small penalty and inside a sentence only if it is longer than a sequence. A dynamic
programme picks the cuts with the least padding plus penalties: the best sequence ending at a cut
needs the minimum of (cost so far + position) over the cuts up to one sequence length before it, which
a monotone queue gives in constant time.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from telemart.llm.pretokens import as_characters, words_of

CACHED_WORDS = 400_000
ID = np.dtype("<u4")


class WordEncoder(dict):
    """Token ids of texts as little-endian 32-bit bytes, with the ids of frequent words remembered."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        tokens = self.tokenizer.model.tokenize(as_characters(word.encode()))
        self[word] = ids = np.array([token.id for token in tokens], ID).tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, ID).tobytes()
        return b"".join(map(self.__getitem__, words_of(text)))

    def sentence_ends(self) -> np.ndarray:
        """For each token id, whether a sentence or line ends after it."""
        size = self.tokenizer.get_vocab_size()
        last = [self.tokenizer.decode([i], skip_special_tokens=False)[-1:] for i in range(size)]
        return np.array([char in (".", "!", "?", "\n") for char in last])


@dataclass(frozen=True)
class PackingPolicy:
    """Sequence length, and the price of a cut in tokens of padding.

    Sentences longer than a sequence may also be cut every ``inner_step`` tokens.
    ``unpadded_powers``: sequences whose length is a power of two need no padding, so the last
    sequence of a run is split into such lengths.
    """

    length: int = 1024
    sentence_cut: float = 1.0
    inner_cut: float = 3.0
    inner_step: int = 8
    run_tokens: int = 1_000_000
    unpadded_powers: bool = True


def possible_cuts(ids: np.ndarray, ends: np.ndarray, document_ends: np.ndarray, policy: PackingPolicy) -> tuple[list[int], list[float]]:
    """Positions where a sequence may end, with their penalties; the start (0) is included."""
    sentences = np.flatnonzero(ends[ids]) + 1
    fixed = np.union1d(np.union1d(sentences, document_ends), [0])
    gaps = np.diff(fixed)
    step = min(policy.inner_step, policy.length)
    long = np.flatnonzero(gaps > policy.length)
    inner = [np.arange(fixed[i] + step, fixed[i + 1], step) for i in long]
    cuts = np.union1d(fixed, np.concatenate(inner)) if inner else fixed
    price = np.full(len(cuts), policy.inner_cut)
    price[np.searchsorted(cuts, sentences)] = policy.sentence_cut
    price[np.searchsorted(cuts, document_ends)] = 0
    return cuts.astype(np.int64).tolist(), price.tolist()


def best_cuts(cuts: list[int], price: list[float], length: int, open_end: bool = False) -> list[int]:
    """The cuts, first and last included, with the least padding plus prices.

    With ``open_end``, the last sequence is left out and costs nothing: others will fill it. No two neighbours in ``cuts`` may be more than ``length`` apart.
    """
    cost, before = [0.0], [0]
    queue: deque[tuple[float, int]] = deque([(float(cuts[0]), 0)])  # (cost + position, index), increasing
    for i in range(1, len(cuts)):
        at = cuts[i]
        while cuts[queue[0][1]] < at - length:
            queue.popleft()
        least, j = queue[0]
        total = least + length - at + price[i]
        cost.append(total)
        before.append(j)
        key = total + at
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, i))
    chosen = [len(cuts) - 1]
    if open_end:
        chosen = [min((i for i in range(len(cuts)) if cuts[i] >= cuts[-1] - length), key=cost.__getitem__)]
    while chosen[-1]:
        chosen.append(before[chosen[-1]])
    return [cuts[i] for i in reversed(chosen)]


def power_lengths(start: int, end: int) -> list[int]:
    """Cuts that split a stretch into lengths that are powers of two, longest first."""
    cuts = [start]
    while cuts[-1] < end:
        cuts.append(cuts[-1] + (1 << ((end - cuts[-1]).bit_length() - 1)))
    return cuts[1:]


COLUMNS = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.list_(pa.int32())),
])


class Packer:
    """Packs documents added one by one; ``flush`` gives the pieces of all but an unfinished sequence."""

    def __init__(self, ends: np.ndarray, policy: PackingPolicy, first_sequence: int, with_ids: bool):
        self.ends, self.policy, self.sequence, self.with_ids = ends, policy, first_sequence, with_ids
        self.documents: list[tuple[int | None, int, int, bytes]] = []  # id, tokens, tokens already packed, the rest
        self.tokens = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.documents.append((doc_id, len(ids) // 4, 0, ids))
        self.tokens += len(ids) // 4

    def flush(self, last: bool) -> pa.RecordBatch:
        """Pack what was added. Unless ``last``, the final sequence is left open for what follows."""
        data = b"".join(ids for *_, ids in self.documents)
        document_ends = np.cumsum([len(ids) // 4 for *_, ids in self.documents], dtype=np.int64)
        cuts, price = possible_cuts(np.frombuffer(data, ID), self.ends, document_ends, self.policy)
        chosen = best_cuts(cuts, price, self.policy.length, open_end=not last or self.policy.unpadded_powers)
        if last:
            chosen += power_lengths(chosen[-1], cuts[-1])  # nothing if the end was not left open
        rows: dict[str, list] = {name: [] for name in COLUMNS.names if name != "ids" or self.with_ids}
        k, start = 0, 0  # the document that holds the next token, and where its rest starts
        for begin, end in zip(chosen, chosen[1:], strict=False):
            at = begin
            while at < end:
                doc_id, tokens, packed, _ = self.documents[k]
                stop = min(end, int(document_ends[k]))
                piece = data[4 * at : 4 * stop]
                values = [doc_id, packed + at - start, stop - at, zlib.crc32(piece), tokens, self.sequence, at - begin]
                if self.with_ids:
                    values.append(np.frombuffer(piece, ID).astype(np.int32))
                for column, value in zip(rows.values(), values, strict=True):
                    column.append(value)
                if stop == document_ends[k]:
                    k, start = k + 1, stop
                at = stop
            self.sequence += 1
        rest = self.documents[k:]
        if rest:
            doc_id, tokens, packed, ids = rest[0]
            rest[0] = (doc_id, tokens, packed + chosen[-1] - start, ids[4 * (chosen[-1] - start) :])
        self.documents, self.tokens = rest, sum(len(ids) // 4 for *_, ids in rest)
        return pa.RecordBatch.from_arrays([pa.array(v, COLUMNS.field(n).type) for n, v in rows.items()], names=list(rows))


def _pack(path: str, policy: PackingPolicy, with_ids: bool) -> Callable:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(path)
        packer = Packer(encoder.sentence_ends(), policy, TaskContext.get().partitionId() << 40, with_ids)
        end_of_document = np.zeros(1, ID).tobytes()
        for batch in batches:
            for doc_id, text in zip(*batch.columns, strict=True):
                packer.add(doc_id.as_py(), encoder.encode(text.as_py() or "") + end_of_document)
                if packer.tokens >= policy.run_tokens:
                    yield packer.flush(last=False)
        yield packer.flush(last=True)

    return task


def pack_documents(docs: DataFrame, tokenizer: str | None = None, policy: PackingPolicy | None = None, with_ids: bool = True) -> DataFrame:
    """One row per piece of a document in a sequence; every token is in exactly one piece.

    ``tokenizer`` is the path of a byte-level BPE file, by default ``byte_bpe_50k.json`` in the folder
    named by TOKENIZER_DIR; it must be readable on every executor. Token 0 follows each document, so a
    NULL or empty text makes one token. ``sequence_id`` is unique, not gapless. A task keeps about
    ``policy.run_tokens`` tokens plus one document in memory.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    kinds = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    kinds += ", ids array<int>" if with_ids else ""
    return docs.select("doc_id", "text").mapInArrow(_pack(path, policy or PackingPolicy(), with_ids), kinds)
