"""Held-out accuracy of the text classifiers, exact neighbours, and odd rows. All texts are made up."""

from __future__ import annotations

import math
import random

import numpy as np

from telemart.llm import licences, quality_rules, rule_ensemble
from telemart.llm import toxicity as T


def test_nearest_examples_equal_a_full_search():
    rng = random.Random(3)
    draw = lambda: tuple(sorted((t, rng.randint(1, 3)) for t in rng.sample(range(30), rng.randint(1, 5))))
    entries = [(terms, 1, 2, i) for i, terms in enumerate({draw() for _ in range(700)})]
    index = T.ExampleIndex(entries, np.array([1 + i / 10 for i in range(30)]))
    for _ in range(60):
        query = draw()
        q, scores = dict(index.vector(query)), []
        for i, (terms, *_) in enumerate(index.entries):
            if cosine := round(math.fsum(q.get(t, 0) * w for t, w in index.vector(terms)), 9):
                scores.append((cosine, i))
        best = sorted(scores, key=lambda x: (-x[0], x[1]))[:30]
        assert np.allclose([s for s, _ in index.nearest(query)], [s for s, _ in best], atol=1e-8)


def test_toxic_documents_score_high(spark):
    rng = random.Random(1)
    plain = [f"word{chr(97 + i)}" for i in range(26)]
    make = lambda toxic: " ".join([*rng.choices(plain, k=40), *(rng.choices(["nastyone", "nastytwo"], k=2) if toxic else [])])
    rows = [(i, make(i % 5 == 0), 1) for i in range(600)] + [(1000, None, 1), (1001, "", 1), (None, make(True), 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, terms int")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(None, None)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in T.score_documents(docs, labels).collect()}
    assert len(scores) == 603 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.5) == (i % 5 == 0) for i in range(400, 600))
    assert scores[None] >= 0.5 and scores[1000] == scores[1001] < 0.5
    assert {r["score"] for r in T.score_documents(docs, labels.limit(0)).collect()} == {0.5}
    assert T.score_documents(docs.limit(0), labels).count() == 0


def test_rules_learn_what_makes_a_document_bad(spark):
    rng = random.Random(2)
    make = lambda good: " ".join(f"w{rng.randint(0, 500)}" + ("" if good else " #") for _ in range(rng.randint(20, 90)))
    rows = [(i, make(i % 3 > 0)) for i in range(450)] + [(900, None), (901, "")]
    stats = quality_rules.with_statistics(spark.createDataFrame(rows, "doc_id long, text string"))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(900, None)], "doc_id long, quality int")
    fitted = rule_ensemble.fit(stats.join(labels, "doc_id"), "quality")
    score = fitted.score(rule_ensemble.features(stats["stats"]))
    scores = {r[0]: r[1] for r in stats.select("doc_id", score).collect()}
    assert all((scores[i] >= 0.5) == (i % 3 > 0) for i in range(300, 450)) and 0 <= scores[900] == scores[901] <= 1
    assert rule_ensemble.fit(stats.join(labels.limit(0), "doc_id"), "quality").weights == {}


def test_tree_paths_become_rules():
    text = "Tree 0 (weight 1.0):\n  If (feature 0 <= 1.5)\n   If (feature 1 > 2.0)\n    Predict: 0.0\n   Else (feature 1 <= 2.0)\n    Predict: 1.0\n  Else (feature 0 > 1.5)\n   Predict: 1.0\n"
    low, high = ("a", "<=", 1.5), ("a", ">", 1.5)
    assert rule_ensemble.tree_rules(text, ["a", "b"]) == {(low,), (high,), (low, ("b", ">", 2.0)), (low, ("b", "<=", 2.0))}


def test_licence_notices_and_nothing_else(spark):
    rng = random.Random(4)
    prose = lambda: " ".join(rng.choices("the of this work is under river public green software driving version free".split(), k=14))
    rows = [(i, f"{prose()}\n{prose()}") for i in range(80)]
    rows += [(100, "Text.\nLicensed under the Apache License, Version 2.0.\n"), (101, "(c) Ann. Released under the MIT License. " + prose()), (102, None), (103, ""), (None, "x")]
    found = licences.licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["line"], r["family"], r["confirmed"]) for r in found} == {(100, 1, "Apache-2.0", True), (101, 0, "MIT", True)}
    assert licences.licence_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_an_example_has_no_vote_of_its_own():
    entries = [(((0, 1),), 1, 1, 7), (((0, 1), (1, 1)), 0, 4, 8)]
    index = T.ExampleIndex(entries, np.ones(2))
    index.calibrate()
    assert index.score(((0, 1),), 1)[0] < index.score(((0, 1),))[0]


def test_wrapped_headers_are_one_notice(spark):
    gpl = """/*
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 */
int main() { return 0; }"""
    bsd = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions
# are met:"""
    mit = """// Permission is hereby granted, free of charge, to any person
// obtaining a copy of this software and associated documentation
// files (the "Software"), to deal in the Software"""
    texts = [gpl, bsd, mit, "Licensed under the Eclipse Public License 2.0.", gpl.replace("GNU General", "GNU Lesser General").replace("program", "library")]
    rng = random.Random(5)
    texts += [" ".join(rng.choices("river stone green walking early letter".split(), k=12)) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted((r["doc_id"], r["line"], r["last_line"], r["family"]) for r in licences.licence_notices(docs).collect() if r["confirmed"])
    assert [(i, family) for i, _, _, family in found] == [(0, "GPL"), (1, "BSD"), (2, "MIT"), (3, "EPL-2.0"), (4, "LGPL")]
    assert found[0][1:3] == (1, 3) and found[1][1:3] == (0, 1)  # the last line has no telling words
