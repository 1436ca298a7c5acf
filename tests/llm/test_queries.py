"""The text jobs and the whole corpus pipeline over one folder of small tables made up for the test."""

from __future__ import annotations

import hashlib

import pytest

import corpus_pipeline
from telemart.llm import queries

PASSAGE = " ".join(f"shared{n} passage{n * 7 % 50}" for n in range(40))  # over 200 bytes
QUESTION = "which river crosses the old town of the northern province before it reaches the wide bay"


def prose(seed: int, words: int = 120) -> str:
    return " ".join(f"w{(seed * 7919 + n * n * 31 + n) % 9973}x{seed}" for n in range(words))


TEXTS = {
    1: prose(1), 2: prose(1), 3: prose(3) + " " + PASSAGE, 4: PASSAGE + " " + prose(4), 5: prose(5) + " " + QUESTION + " " + prose(6),
    6: "too short", 7: None, 8: "", 9: prose(9),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("texts"))
    docs = [(i, text, "en", "web", len(text or "")) for i, text in TEXTS.items()]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars int"),
        "labels": ([(i, int(i != 6), 0) for i in TEXTS], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, QUESTION)], "item_id long, text string"),
        "pages": ([(1, "u1", "<article><p>One &amp; two.</p></article>"), (2, "u2", "<article><p>One &amp; two.</p></article>"), (3, "u3", None)],
                  "page_id long, url string, html string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_pages_come_back_from_archives(spark, folder):
    rows = {r.page_id: r for r in queries.archived_pages(spark, folder).collect()}
    assert {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in rows.items()} == {
        1: ("revisit", 2, 40), 2: ("response", None, 40), 3: ("response", None, 0),
    }


def test_texts_of_pages(spark, folder):
    assert {tuple(r) for r in queries.page_texts(spark, folder).collect()} == {(1, "u1", "One & two.", 10), (2, "u2", "One & two.", 10), (3, "u3", "", 0)}


def test_quality_of_every_document(spark, folder):
    rows = {r.doc_id: r for r in queries.document_quality(spark, folder).collect()}
    assert rows.keys() == TEXTS.keys()
    assert {i for i, r in rows.items() if r.base_failed} == {6, 7, 8} == {i for i, r in rows.items() if not r.kept}
    assert rows[1].n_words == 120 and rows[1].word_chars == len(TEXTS[1].replace(" ", ""))


def test_groups_of_copies(spark, folder):
    groups = {r.doc_id: r.component_id for r in queries.simhash_groups(spark, folder).collect()}
    assert groups == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9}


def test_repeated_strings_are_cut(spark, folder):
    rows = {r.doc_id: r for r in queries.repeated_strings_cut(spark, folder).collect()}
    assert [rows[i].n_removed for i in (1, 2, 5, 9)] == [len(TEXTS[1]), len(TEXTS[2]), 0, 0]
    assert rows[3].n_removed == rows[4].n_removed == len(PASSAGE)
    assert rows[3].kept_sha256 == hashlib.sha256((prose(3) + " ").encode()).hexdigest()


def test_benchmark_items_are_found(spark, folder):
    assert [(r.doc_id, r.item_id, r.distance, r.passage) for r in queries.benchmark_leaks(spark, folder).collect()] == [(5, 1, 0, QUESTION)]


def test_scores_cover_every_document(spark, folder):
    for score, limit in ((queries.quality_scores, 0.3), (queries.toxicity_scores, 0.5)):
        rows = score(spark, folder).collect()
        assert sorted(r.doc_id for r in rows) == sorted(TEXTS)
        assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= limit) for r in rows)


def test_stages_take_effect_in_order(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append({r.doc_id: r.text for r in docs.collect()})
    good, distinct, cut, clean = left
    assert set(good) == {1, 2, 3, 4, 5, 9}
    assert len(set(distinct) & {1, 2}) == 1 and set(distinct) >= {3, 4, 5, 9}
    assert PASSAGE not in cut[3] and PASSAGE not in cut[4] and cut[9] == TEXTS[9]
    assert set(clean) == set(cut) - {5}
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(clean)
