"""Sorting against Python's sort, and removed bytes against a search for every window."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest

from telemart.llm import repeats
from telemart.llm.suffix_sort import common_prefix, deep_shallow_sort


def test_sorts_strings_with_long_common_prefixes():
    rng = random.Random(2)
    for _ in range(200):
        stems = [bytes(rng.choices(b"ab", k=rng.randint(0, 40))) for _ in range(3)]
        strings = [rng.choice(stems) + bytes(rng.choices(b"abc", k=rng.randint(0, 6))) for _ in range(rng.randint(0, 40))]
        order, lengths = deep_shallow_sort(strings)
        assert [strings[i] for i in order] == sorted(strings) and sorted(order) == list(range(len(strings)))
        assert lengths == [common_prefix(strings[a], strings[b]) if k else 0 for k, (a, b) in enumerate(zip([0, *order], order))]


def plain_cut(texts: list[str | None], length: int) -> list[tuple]:
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    rows = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if counts[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(d, gone) if not g)
        rows.append((len(d), sum(gone), sum(g and not p for p, g in zip(b"\0" + gone, gone)), hashlib.sha256(kept).hexdigest()))
    return rows


@pytest.mark.parametrize("sorted_stretches", [4096, 2])  # the second counts the windows of most anchors
def test_removed_bytes_equal_a_search_for_every_window(spark, monkeypatch, sorted_stretches):
    monkeypatch.setattr(repeats, "SORTED_STRETCHES", sorted_stretches)
    rng = random.Random(6)
    make = lambda n: "".join(rng.choices("abcdeé ", k=n))
    shared = [make(n) for n in (199, 205, 260, 700)]
    texts = [make(rng.randint(0, 300)) + rng.choice(shared)[rng.randint(0, 40) :] + make(rng.randint(0, 300)) for _ in range(40)]
    near = make(1500)
    texts += [near, near[:700] + "X" + near[700:], near[:900] + near[901:], near, "a" * 900, "ab" * 300, "b" * 200, "b" * 199, None, "", shared[3] * 3]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    cut = {r["row"]["doc_id"]: tuple(r["cut"])[1:] for r in repeats.cut_repeats(docs).collect()}
    assert [cut[i] for i in range(len(texts))] == plain_cut(texts, 200)


def test_odd_rows(spark):
    text = "".join(random.Random(1).choices("abcdefg ", k=500))
    rows = [(1, text, "x"), (1, text, "x"), (None, "short", "y"), (2, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    kept = repeats.without_repeats(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, spark.createDataFrame([(1, "", "x"), (1, "", "x"), *rows[2:]], docs.schema).collect()))
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_whole_table_against_a_search(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    cut = {r["row"]["doc_id"]: tuple(r["cut"])[1:] for r in repeats.cut_repeats(docs).collect()}
    assert [cut[i] for i in texts] == plain_cut(list(texts.values()), 200)
