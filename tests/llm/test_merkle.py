"""Trees and proofs against a plain recursive tree."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import pytest

from telemart.llm import merkle as M
from telemart.llm.queries import document_manifest


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row, lower=False):
    doc_id, text, lang, source, n_chars = row
    if lower and text is not None:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def tree(leaves):
    """The root, and for each leaf the runs on its way up: (digests of the run, own place in it)."""
    ways, places, nodes = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(nodes) > 1:
        for way, i in zip(ways, places):
            way.append((nodes[i // 8 * 8 : i // 8 * 8 + 8], i % 8))
        places = [i // 8 for i in places]
        nodes = [digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], ways


def plain(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append(row)
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {}
    for lang in order:
        groups[lang].sort(key=lambda r: (r[0] is not None, r[0], leaf_of(r)))
        trees[lang] = tree([leaf_of(r) for r in groups[lang]])
    root, tops = tree([trees[lang][0] for lang in order])
    out = []
    for lang, top in zip(order, tops):
        for row, way in zip(groups[lang], trees[lang][1]):
            lower = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0
            node, proof = leaf_of(row, lower), ""
            for run, i in way + top:
                proof += "".join(run[:i] + run[i + 1 :])
                node = digest("".join([*run[:i], node, *run[i + 1 :]]))
            out.append((row[0], leaf_of(row), trees[lang][0], root, digest(proof), node, node == root))
    return out


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, path string"


def manifest_of(spark, folder, rows):
    spark.createDataFrame([(*row, "clashing", "names") for row in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return [tuple(row) for row in document_manifest(spark, folder).collect()]


def by_id(rows):
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))


@pytest.mark.parametrize("levels", [1, 4])  # of a block: one nests many small trees, the other is the usual depth
def test_proofs_equal_a_plain_tree(spark, scratch, monkeypatch, levels):
    monkeypatch.setattr(M, "LEVELS", levels)
    sizes = {"en": 600, "de": 65, "pt": 64, "fr": 9, "it": 8, "é": 1, "": 2, None: 17}
    rows = [(7 * i % 1000 + 1000 * k, f"Text {i} É", lang, "s" if i % 5 else None, i) for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [(5, None, "en", "s", None), (None, "No id", "en", "s", 1), (1, "Twice", "pt", "s", 5), (1, "Twice", "pt", "s", 5)]
    assert by_id(manifest_of(spark, scratch, rows)) == by_id(plain(rows))


def test_one_document_and_none(spark, scratch):
    row = (3, "Lone", "en", "s", 4)
    assert manifest_of(spark, f"{scratch}/one", [row]) == plain([row])
    assert manifest_of(spark, f"{scratch}/none", []) == []
