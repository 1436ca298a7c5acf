"""Text statistics against a plain recount, and the guarantee behind the chosen cutoffs."""

from __future__ import annotations

import random
import re
from collections import Counter

from telemart.llm import quality_rules as rules
from telemart.llm.text_stats import text_statistics

# Texts made up for the tests: empty, blank, repeated, symbols, odd white space.
ODD = ["", " \n\t", "a b c a b c", "a a a a a a", "x # y\n# y\nx # y\n\n\n", "a b  c\x1cd é\U0001f600", "w " * 40,
       "one two three four one two three five two three four"]


def recount(text: str) -> tuple[int, ...]:
    words = re.findall("[^\x20\x09-\x0d]+", text)
    grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    marked = {j for i, g in enumerate(grams) if grams.count(g) > 1 for j in range(i, i + 3)}
    lines = text.split("\n")
    repeats = sum(bool(re.search("[^\x20\x09-\x0d]", line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(marked)


def test_statistics_equal_a_plain_recount():
    for text in ODD:
        assert text_statistics(text)[:5] == recount(text), text
    assert text_statistics(None) == text_statistics("")


def test_binomial_tail_is_exact():
    assert abs(rules.binomial_tail(0, 10, 0.1) - 0.9**10) < 1e-12
    assert abs(rules.binomial_tail(2, 4, 0.5) - 11 / 16) < 1e-12
    assert rules.binomial_tail(5, 5, 0.5) == 1.0


def test_walk_stops_at_the_first_cutoff_that_may_reject_too_many():
    policy = rules.RiskPolicy()
    choose = lambda good, bad: rules.choose_cutoff((3.0, 2.0, 1.0), good, bad, 2000, policy, 12, 0.01)
    assert choose([0, 0, 0], [1, 5, 9]) == 1.0
    assert choose([0, 0, 40], [1, 5, 900]) == 2.0
    assert choose([0, 0, 0], [5, 5, 5]) == 3.0  # a stricter cutoff that catches no more is not taken
    assert choose([30, 0, 0], [5, 50, 500]) is None


def test_few_labels_are_pooled_and_tested_jointly():
    assert rules.pooled_classes([739, 1408, 897, 199], rules.RiskPolicy()) == [range(0, 1), range(1, 2), range(2, 4)]
    assert rules.pooled_classes([77, 139, 97, 14], rules.RiskPolicy()) == [range(0, 4)]
    # Good documents are above no cutoff of the first measure, but many are above lenient ones of the second.
    good, bad = Counter({(15, 10, 9): 300, (15, 2, 9): 27}), Counter({(9, 10, 9): 20, (15, 2, 9): 30, (9, 2, 9): 7})
    assert rules.choose_rule(good, bad, rules.RiskPolicy(), 1) == (9, 0, 0)
    assert rules.choose_rule(Counter({(15, 10, 9): 100}), bad, rules.RiskPolicy(), 1) == (0, 0, 0)  # proves too little


def test_cutoffs_apply_with_some_hundred_labels(spark):
    texts = [" ".join(f"w{i}x{k}" + " #" * (k % 10 == 0) for i in range(size)) for k, size in enumerate([60, 200, 500, 1300] * 100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 10 != 0)) for k in range(400)], "doc_id long, quality int")
    kept = rules.keep_good_documents(docs, labels)
    assert kept.count() == 360 and kept.where("text like '%#%'").count() == 0


def test_documents_above_the_cutoffs_go(spark):
    clean, noisy, short = " ".join(f"w{i}" for i in range(60)), " ".join(f"w{i} #" for i in range(60)), "too short"
    rows = [(i, f"{noisy if i % 4 == 0 else clean} x{i}", 7) for i in range(3200)] + [(-1, None, 7), (-2, short, 7), (None, clean, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, stats int")  # a column named like an internal one
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(3200)] + [(None, None)], "doc_id long, quality int")
    kept = rules.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert kept.count() == 2401 and kept.where("text like '%#%'").count() == 0
    assert rules.keep_good_documents(docs, labels.limit(0)).count() == 3201  # no labels: base rules only
    assert rules.keep_good_documents(docs.limit(0), labels).count() == 0


def test_copies_are_one_proof_and_classes_without_labels_get_no_cutoff(spark):
    rng = random.Random(8)
    make = lambda n, mark: " ".join(f"w{rng.randint(0, 9999)}{mark if rng.random() < 0.9 else ''}" for _ in range(n))
    good, junk = [make(rng.randint(60, 140), "") for _ in range(900)], [make(rng.randint(60, 900), " #") for _ in range(200)]
    cutoffs = lambda texts: rules.select_cutoffs(
        rules.with_statistics(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")),
        spark.createDataFrame([(i, int(t not in junk)) for i, t in enumerate(texts)], "doc_id long, quality int"),
    )
    assert cutoffs(good[:1] * 900 + junk) == {}
    assert {level for level, _ in cutoffs(good + junk)} == {0}
