"""Codes, errors and codebooks against a plain implementation of the same rounds."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

from telemart.llm import vector_codes as V
from telemart.llm.queries import compressed_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain(rows, entries=256, rounds=4):
    """Exact integers and plain loops; rows are (vec_id, vector, label)."""
    kept = sorted((i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 4
    parts = {i: [v[p * width : (p + 1) * width] for p in range(4)] for i, v, _ in kept}
    books = [[parts[i][p] for i, *_ in kept[:entries]] for p in range(4)]

    def closest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(4):
            members = defaultdict(list)
            for i in parts:
                members[closest(parts[i][p], books[p])[1]].append(parts[i][p])
            for e, group in members.items():
                books[p][e] = [sum(column) // len(group) for column in zip(*group)]
    out, by_label = {}, defaultdict(int)
    for i, _, label in kept:
        found = [closest(parts[i][p], books[p]) for p in range(4)]
        out[i] = "".join(f"{e:02x}" for _, e in found), sum(d for d, _ in found), label
        by_label[label] += out[i][1]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {i: (code, error, by_label[label], digest) for i, (code, error, label) in out.items()}


def vectors(rng, n, size=8):
    centres = [[rng.uniform(-1, 1) for _ in range(size)] for _ in range(5)]
    # Values with few binary digits, so that they survive single precision.
    return [(i, [round((c + rng.gauss(0, 0.2)) * 4096) / 4096 for c in rng.choice(centres)], rng.choice([0, 1, None])) for i in range(n)]


def codes_of(spark, folder, rows):
    spark.createDataFrame([(*row, "clashing") for row in rows], SCHEMA).write.parquet(f"{folder}/embeddings.parquet")
    return compressed_vectors(spark, folder).collect()


def test_codes_equal_a_plain_implementation(spark, scratch):
    rng = random.Random(3)
    rows = vectors(rng, 400)
    rows += [(400 + i, rows[7][1], 1) for i in range(200)]  # a third are copies of one vector
    rows += [(700, None, 1), (701, [None] + [0.5] * 7, 1), (702, [float("nan")] * 8, 0), (703, [float("inf")] * 8, 0)]
    rng.shuffle(rows)
    got = {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in codes_of(spark, scratch, rows)}
    assert got == plain(rows)


def test_fewer_vectors_than_entries_and_repeated_rows(spark, scratch):
    rows = vectors(random.Random(4), 3)
    got = codes_of(spark, scratch, [*rows, rows[0], (None, [0.25] * 8, None), (9, [0.25] * 4, 1), (10, [], 1)])
    assert sorted((r.vec_id is None, r.vec_id) for r in got if r.vec_id is not None) == [(False, 0), (False, 0), (False, 1), (False, 2)]
    assert len(got) == 5 and all(r.error == 0 for r in got)


def test_empty_table(spark, scratch):
    assert codes_of(spark, scratch, []) == []


def test_large_components_stay_exact():
    import numpy as np

    parts = np.array([[V.LARGEST, -V.LARGEST], [V.LARGEST - 1, 0]], np.int32)
    entry, error = V.nearest(parts, np.array([[-V.LARGEST, V.LARGEST], [V.LARGEST, 1]], np.int64))
    assert entry.tolist() == [1, 1] and error.tolist() == [(V.LARGEST + 1) ** 2, 2]
