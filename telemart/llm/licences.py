"""Licence notices in documents, by a trained paragraph classifier confirmed by templates.

A sparse logistic regression over word pairs and triples of known notices tells licence families apart.
It learns from variants of the templates below and from paragraphs of the corpus, which stand for the
class "unknown". Its temperature is set on paragraphs kept out of training, so that probabilities mean
what they say. A predicted family is confirmed if one of its templates is largely contained in the
paragraph. Notices often wrap over several lines: neighbouring lines that share words with templates are
read as one paragraph, without comment marks.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Container, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "unknown"
# Usual notices of each family.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "This project is released under the Apache 2.0 license.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "This software is distributed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "BSD": (
        "Distributed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "Licensed under the GPL version 2 or later.",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "Licensed under the LGPL version 2.1 or later.",
    ),
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
        "Licensed under the Eclipse Public License 2.0.",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC0": (
        "Released into the public domain under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work.",
    ),
}
# Sentences with words of licences that grant none.
NOT_LICENCES = (
    "She renewed her driving licence under the new rules.",
    "The restaurant is licensed to sell wine.",
    "All rights reserved.",
    "This work is protected by copyright law.",
    "The software is distributed on two discs.",
    "Permission is required to enter the building.",
    "The general public is welcome.",
)
COMMENT = re.compile(r"^\s*(?:/\*+|\*+/?|//+|#+|--+|;+|%+|<!--|\"\"\")|(?:\*/|-->)\s*$")
VARIANTS, PARAGRAPHS = 40, 2000  # per template, and at most about this many of the corpus


def grams(text: str) -> set[tuple[str, ...]]:
    words = re.findall(r"\w+", text.lower())
    return {*zip(words, words[1:], strict=False), *zip(words, words[1:], words[2:], strict=False)}


def examples(paragraphs: list[str], seed: int = 3) -> list[tuple[str, str]]:
    """(family, text): templates with words dropped or other text around them, and texts of no family."""
    rng = random.Random(seed)
    around = [p for p in paragraphs if p.split()] or ["see below"]
    rows = [(UNKNOWN, p) for p in (*paragraphs, *NOT_LICENCES * VARIANTS)]
    for family, templates in TEMPLATES.items():
        for template in templates:
            rows.append((family, template))
            for _ in range(VARIANTS):
                words = [w for w in template.split() if rng.random() > 0.05]
                before, after = (" ".join(rng.choice(around).split()[: rng.choice((0, 0, 5, 20))]) for _ in range(2))
                rows.append((family, f"{before} {' '.join(words)} {after}"))
    rng.shuffle(rows)
    return rows


class ParagraphClassifier:
    """``weights`` has a row of class weights for each gram, ``shift`` one value for each class."""

    def __init__(self, classes: list[str], weights: dict[tuple[str, ...], np.ndarray], shift: np.ndarray, temperature: float = 1.0):
        self.classes, self.weights, self.shift, self.temperature = classes, weights, shift, temperature
        self.templates = {family: [grams(t) for t in texts] for family, texts in TEMPLATES.items()}

    def scores(self, found: set[tuple[str, ...]]) -> np.ndarray:
        return self.shift + sum(self.weights[g] for g in sorted(found & self.weights.keys()))

    def predict(self, text: str) -> tuple[str, float, float]:
        """The family, its probability, and the share of its best template that the text contains."""
        found = grams(text)
        if found.isdisjoint(self.weights):
            return UNKNOWN, 1.0, 0.0
        scores = self.scores(found) / self.temperature
        chances = np.exp(scores - scores.max())
        best = int(np.argmax(chances))
        family = self.classes[best]
        alike = max((len(t & found) / len(t) for t in self.templates.get(family, ())), default=0.0)
        return family, float(chances[best] / chances.sum()), alike


def train(docs: DataFrame, penalty: float = 0.0005) -> ParagraphClassifier:
    """Fit the classifier; the corpus gives at most about ``PARAGRAPHS`` paragraphs, chosen by a hash."""
    spark = docs.sparkSession
    share = min(1.0, PARAGRAPHS / max(1, docs.count()))
    chosen = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    lines = chosen.select(F.substring(F.element_at(F.split("text", "\n"), 1), 1, 500).alias("line"))  # one a document, as context only
    known = set().union(*(grams(t) for texts in TEMPLATES.values() for t in texts))
    ordinary = [r["line"] for r in lines.where("line is not null").distinct().collect() if len(grams(r["line"]) & known) < 3]
    rows, classes = examples(sorted(ordinary)), [UNKNOWN, *TEMPLATES]
    number = {g: i for i, g in enumerate(sorted(known))}
    vector = lambda text: Vectors.sparse(len(number), sorted((number[g], 1.0) for g in grams(text) & known))
    held_out, kept = rows[::5], [r for i, r in enumerate(rows) if i % 5]
    data = spark.createDataFrame([(float(classes.index(c)), vector(t)) for c, t in kept], ["label", "features"])
    model = LogisticRegression(family="multinomial", elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(data)
    matrix = model.coefficientMatrix.toArray()
    weights = {g: matrix[:, i] for g, i in number.items() if matrix[:, i].any()}
    fitted = ParagraphClassifier(classes, weights, model.interceptVector.toArray())
    logits = np.array([fitted.scores(grams(t)) for _, t in held_out])
    truth = np.array([classes.index(c) for c, _ in held_out])

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        top = scaled.max(axis=1)
        return float((np.log(np.exp(scaled - top[:, None]).sum(axis=1)) + top - scaled[np.arange(len(truth)), truth]).mean())

    fitted.temperature = min(np.geomspace(0.1, 5, 40), key=loss)
    return fitted


def paragraphs(text: str, known: Container[tuple[str, ...]]) -> Iterator[tuple[int, list[str]]]:
    """Runs of lines that hold ``known`` grams, with the number of the first; gaps and other lines end a run."""
    first, run = 0, []
    for i, line in enumerate(text.split("\n")):
        line = COMMENT.sub("", line).strip()
        if line and any(gram in known for gram in grams(line)):
            first = first if run else i
            run.append(line)
        elif run:
            yield first, run
            run = []
    if run:
        yield first, run


def _scan(shared: Broadcast, least_chance: float, least_alike: float) -> Callable:
    kind = pa.list_(pa.struct([("line", pa.int32()), ("last_line", pa.int32()), ("family", pa.string()), ("probability", pa.float64()), ("template_share", pa.float64()), ("confirmed", pa.bool_()), ("text", pa.string())]))

    def notices(text: str | None) -> list[dict]:
        rows = []
        for first, lines in paragraphs(text or "", shared.value.weights):
            found = [(first, first + len(lines) - 1, " ".join(lines), *shared.value.predict(" ".join(lines)))]
            if len(lines) > 1 and found[0][-1] < least_alike:  # not one notice over several lines
                found = [(first + i, first + i, line, *shared.value.predict(line)) for i, line in enumerate(lines)]
            for line, last, words, family, chance, alike in found:
                if family != UNKNOWN and chance >= least_chance:
                    values = line, last, family, chance, alike, alike >= least_alike, words
                    rows.append(dict(zip(kind.value_type.names, values, strict=True)))
        return rows

    def batches(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts:
            yield pa.array([notices(t.as_py()) for t in texts], kind)

    return batches


def licence_notices(docs: DataFrame, least_chance: float = 0.5, least_alike: float = 0.6) -> DataFrame:
    """A row per licence notice: ``doc_id, line, last_line, family, probability, template_share, confirmed, text``.

    Lines count from 0. NULL and empty texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(docs))
    kind = "array<struct<line: int, last_line: int, family: string, probability: double, template_share: double, confirmed: boolean, text: string>>"
    found = F.arrow_udf(_scan(shared, least_chance, least_alike), kind).asNondeterministic()
    return docs.select("doc_id", F.inline(found(F.col("text"))))
