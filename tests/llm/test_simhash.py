"""Fingerprints and their groups against brute force."""

from __future__ import annotations

import random
import re

import xxhash

from telemart.llm import simhash
from telemart.llm.components import connected_components


def plain_fingerprint(text: str) -> int:
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def plain_components(nodes, links) -> dict:
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_fingerprint_equals_a_plain_one():
    for text in ["", "One", "One TWO", "a b c", "É À b C d e f g\x1ch", "x y z " * 50]:
        assert simhash.fingerprint(text, 3) == plain_fingerprint(text), text


def test_components_of_chains_and_stars(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = plain_components({n for link in links for n in link}, links)
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert found == {n: expected[n] for n in linked}


def test_links_connect_all_close_fingerprints(spark):
    rng = random.Random(3)
    values = [rng.getrandbits(64) - (1 << 63) for _ in range(60)]
    for _ in range(240):  # chains of values one to three bits away from earlier ones
        value = rng.choice(values)
        for bit in rng.sample(range(63), rng.randint(1, 3)):
            value ^= 1 << bit
        values.append(value)
    values = sorted(set(values))
    rows = list(enumerate(values))
    links = simhash.similar_links(spark.createDataFrame(rows, "rep long, fp long"), 2).collect()
    close = [(i, j) for i, a in rows for j, b in rows if i < j and (a ^ b).bit_count() <= 2 or i == j]
    assert {tuple(sorted(x)) for x in links} <= set(close)
    assert plain_components(range(len(rows)), links) == plain_components(range(len(rows)), close)


def test_odd_rows_and_one_kept_row_a_group(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text, 1), (3, text, 1), (3, text, 1), (9, None, 1), (8, "", 1), (7, "quite another text", 1), (None, text, 1), (None, "alone", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp int")
    groups = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicate_groups(docs, 3, 2).collect()}
    assert groups == {(5, 3), (3, 3), (9, 8), (8, 8), (7, 7), (None, 3), (None, None)}
    kept = simhash.keep_one_of_each_group(docs, 3, 2)
    assert kept.columns == docs.columns
    assert sorted(r["text"] for r in kept.collect()) == sorted([text, text, "", "quite another text", "alone"])
    assert simhash.near_duplicate_groups(docs.limit(0), 3, 2).count() == 0
