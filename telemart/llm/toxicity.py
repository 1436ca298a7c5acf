"""Toxicity scores from the nearest labelled examples by TF-IDF cosine.

The terms are the words whose presence depends most on the label in the examples; their document
frequencies are counted over all documents. Examples with equal vectors are one entry with a number of
votes. Entries lie in an inverted index in blocks; each term knows its largest weight in every block, so
blocks that cannot hold a nearer neighbour are skipped and the neighbours found are still exact. Their
votes, weighted by similarity, are calibrated on the examples themselves, each judged without its own vote.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemart.session import materialize

BLOCK, FIRST_BLOCKS = 64, 8  # entries in a block, and blocks that are scored before any is ruled out
Terms = tuple[tuple[int, int], ...]  # (term, how often), by term


@dataclass(frozen=True)
class SearchPolicy:
    """``max_examples`` bounds the labelled rows learned from; words whose chi-squared with the label is under ``min_chi2`` don't count."""

    max_examples: int = 20_000
    min_chi2: float = 20.0
    neighbours: int = 30
    prior_votes: float = 1.0


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\W\d_]+", (text or "").lower())


def _words_of(text: Column) -> Column:
    def batch(texts: pa.Array) -> pa.Array:
        return pa.array([list(set(words(t.as_py()))) for t in texts], pa.list_(pa.string()))

    return F.arrow_udf(batch, "array<string>").asNondeterministic()(text)


def choose_terms(examples: DataFrame, policy: SearchPolicy) -> list[str]:
    """The words most dependent on the label (chi-squared over documents), from ``text`` and ``toxic``."""
    n, toxic = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if toxic in (0, n):
        return []
    counts = examples.select("toxic", F.explode(_words_of(F.col("text"))).alias("term")).groupBy("term").agg(
        F.count("*").alias("df"), F.sum("toxic").alias("bad")
    )
    df, bad = F.col("df").cast("double"), F.col("bad")
    gap = bad * n - df * toxic  # observed less expected, times n
    chi2 = gap * gap * n / (df * (n - df + 0.5) * toxic * (n - toxic))
    best = counts.where("df > 2").select("term", chi2.alias("chi2")).where(F.col("chi2") >= policy.min_chi2)
    return sorted(r["term"] for r in best.collect())  # from at most max_examples texts


def terms_of(text: Column, terms: list[str]) -> Column:
    """An array of (term number, count) of the given terms in a text."""
    number = {term: i for i, term in enumerate(terms)}

    def batch(texts: pa.Array) -> pa.Array:
        found = [sorted(Counter(number[w] for w in words(t.as_py()) if w in number).items()) for t in texts]
        rows = [[{"term": t, "n": n} for t, n in row] for row in found]
        return pa.array(rows, pa.list_(pa.struct([("term", pa.int32()), ("n", pa.int32())])))

    return F.arrow_udf(batch, "array<struct<term: int, n: int>>").asNondeterministic()(text)


def _documents_per_term(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of a task have each term: one row per term and task, however many documents there are."""
    counts: Counter = Counter()
    for batch in batches:
        for found in batch.column(0).flatten().value_counts():
            counts[found["values"].as_py()] += found["counts"].as_py()
    yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.int32()), pa.array(counts.values(), pa.int64())], ["term", "n"])


@dataclass
class ExampleIndex:
    """Nearest entries by cosine. ``entries`` has (terms, toxic votes, all votes, an example's id)."""

    entries: list[tuple[Terms, int, int, int | None]]
    idf: np.ndarray
    policy: SearchPolicy = field(default_factory=SearchPolicy)

    def __post_init__(self) -> None:
        self.entries = sorted(self.entries, key=lambda e: e[0])  # alike entries share blocks
        postings: dict[int, list[tuple[int, float]]] = {}
        for i, (terms, *_) in enumerate(self.entries):
            for term, weight in self.vector(terms):
                postings.setdefault(term, []).append((i, weight))
        self.postings = {}
        for term, rows in postings.items():
            ids, weights = np.array([i for i, _ in rows]), np.array([w for _, w in rows])
            block_of = ids // BLOCK
            blocks, starts = np.unique(block_of, return_index=True)
            self.postings[term] = ids, weights, block_of, blocks, np.maximum.reduceat(weights, starts)
        self.toxic = np.array([e[1] for e in self.entries], float)
        self.votes = np.array([e[2] for e in self.entries], float)
        self.slope, self.shift = 1.0, 0.0
        self.entry_of = {terms: i for i, (terms, *_) in enumerate(self.entries)}
        self.found: dict[tuple[Terms, int | None], tuple[float, list[int | None]]] = {}

    def vector(self, terms: Terms) -> list[tuple[int, float]]:
        weights = [(1 + math.log(n)) * self.idf[t] for t, n in terms]
        length = math.sqrt(sum(w * w for w in weights)) or 1.0
        return [(t, w / length) for (t, _), w in zip(terms, weights, strict=True)]

    def nearest(self, terms: Terms) -> list[tuple[float, int]]:
        """The most similar entries as (cosine, entry), best first; ties go to the first entry.

        The most promising blocks are scored first. Their best entries rule out most of the others, and
        the blocks left are scored together.
        """
        query = [(w, *self.postings[t]) for t, w in self.vector(terms) if t in self.postings]
        bounds = np.zeros(-(-len(self.entries) // BLOCK))
        for weight, _, _, _, blocks, largest in query:
            bounds[blocks] += weight * largest
        first = np.zeros(len(bounds), bool)
        first[np.argsort(-bounds, kind="stable")[:FIRST_BLOCKS]] = True
        scores = np.zeros(len(self.entries))
        self._add_scores(scores, query, first)
        least = self._best(scores)[-1:]
        enough = scores[least[0]] if len(least) and np.count_nonzero(scores) >= self.policy.neighbours else 0.0
        self._add_scores(scores, query, ~first & (bounds > 0) & (bounds >= enough - 1e-9))
        return [(float(scores[i]), int(i)) for i in self._best(scores)]

    @staticmethod
    def _add_scores(scores: np.ndarray, query: list[tuple], chosen: np.ndarray) -> None:
        """Add the cosines of the entries in the chosen blocks, rounded so that equal vectors tie."""
        if chosen.any():
            for weight, ids, weights, block_of, _, _ in query:
                among = chosen[block_of]
                scores[ids[among]] += weight * weights[among]
            np.round(scores, 9, out=scores)

    def _best(self, scores: np.ndarray) -> np.ndarray:
        found = np.flatnonzero(scores)
        if len(found) > self.policy.neighbours:
            found = found[scores[found] >= -np.partition(-scores[found], self.policy.neighbours - 1)[self.policy.neighbours - 1]]
        return found[np.argsort(-scores[found], kind="stable")][: self.policy.neighbours]

    def vote(self, near: list[tuple[float, int]], own: int | None = None, label: int = 0) -> float:
        """The log odds of the similarity-weighted votes, optionally without one vote of entry ``own``."""
        share = self.toxic.sum() / self.votes.sum()
        bad, total = self.policy.prior_votes * share, self.policy.prior_votes
        for similarity, i in near:
            bad += similarity**4 * (self.toxic[i] - (label if i == own else 0))
            total += similarity**4 * (self.votes[i] - (i == own))
        chance = min(max(bad / total, 1e-4), 1 - 1e-4)
        return math.log(chance / (1 - chance))

    def calibrate(self) -> None:
        """Fit score = logistic(slope * vote + shift) to the entries, each without its own vote."""
        rows = []
        for i, (terms, toxic, votes, _) in enumerate(self.entries):
            near = self.nearest(terms) if terms else [(1.0, i)]
            rows += [(self.vote(near, i, label), label, n) for label, n in ((1, toxic), (0, votes - toxic)) if n]
        x, y, n = (np.array(c, float) for c in zip(*rows, strict=True))
        x = np.stack([x, np.ones_like(x)])
        beta = np.array([1.0, 0.0])
        for _ in range(25):  # Newton's method, drawn slightly towards (1, 0)
            p = 1 / (1 + np.exp(-np.clip(beta @ x, -30, 30)))
            slope = x @ (n * (y - p)) - (beta - [1.0, 0.0])
            beta = beta + np.linalg.solve((x * (n * p * (1 - p))) @ x.T + np.eye(2), slope)
        self.slope, self.shift = (float(b) for b in beta) if np.isfinite(beta).all() and beta[0] > 0 else (1.0, 0.0)

    def score(self, terms: Terms, label: int | None = None) -> tuple[float, list[int | None]]:
        """The calibrated score, and the ids of the nearest examples as evidence.

        ``label`` is that of a text which is itself an example; its own vote doesn't count.
        """
        key = terms, label
        if key not in self.found:
            if len(self.found) > 200_000:
                self.found.clear()
            own = None if label is None else self.entry_of.get(terms)
            # texts without any term are like the examples without any
            near = self.nearest(terms) if terms else [(1.0, i) for i, e in enumerate(self.entries) if not e[0]]
            odds = self.slope * self.vote(near, own, label or 0) + self.shift
            self.found[key] = 1 / (1 + math.exp(-odds)), [self.entries[i][3] for _, i in near[:5]]
        return self.found[key]


def _score(shared: Broadcast) -> Callable:
    """Scores of terms; ``shared`` has the index and the labels of its examples by id."""
    kind = pa.struct([("score", pa.float64()), ("nearest", pa.list_(pa.int64()))])

    def batches(parts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        index, labels = shared.value
        for ids, rows in parts:
            found = [index.score(tuple((t["term"], t["n"]) for t in row), labels.get(i)) for i, row in zip(ids.to_pylist(), rows.to_pylist(), strict=True)]
            yield pa.array([{"score": s, "nearest": near} for s, near in found], kind)

    return batches


def score_documents(docs: DataFrame, labels: DataFrame, policy: SearchPolicy | None = None) -> DataFrame:
    """``doc_id, score, nearest`` of every row: how likely it is toxic, and ids of like examples.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; others are ignored). At most about
    ``policy.max_examples`` labelled rows, chosen by a hash of their id, are learned from. NULL and empty
    texts are scored like examples without telling words. Without labels every score is 0.5.
    """
    policy = policy or SearchPolicy()
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    share = policy.max_examples / max(known.count(), policy.max_examples)
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    examples = materialize(docs.select("doc_id", "text").join(known, "doc_id"), "toxicity")
    terms = choose_terms(examples, policy)
    found = materialize(docs.select("doc_id", terms_of(F.col("text"), terms).alias("terms")), "toxicity")
    total = found.count()
    counted = found.select(F.col("terms.term").alias("terms")).mapInArrow(_documents_per_term, "term int, n bigint")
    df = {r["term"]: r["n"] for r in counted.groupBy("term").agg(F.sum("n").alias("n")).collect()}
    idf = np.array([math.log((1 + total) / (1 + df.get(i, 0))) + 1 for i in range(len(terms))])
    entries = found.join(known, "doc_id").groupBy("terms").agg(F.sum("toxic"), F.count("*"), F.min("doc_id")).collect()  # at most max_examples
    if not entries:
        return found.select("doc_id", F.lit(0.5).alias("score"), F.array().cast("array<bigint>").alias("nearest"))
    index = ExampleIndex([(tuple((t["term"], t["n"]) for t in row[0]), *row[1:]) for row in entries], idf, policy)
    index.calibrate()
    own = {r["doc_id"]: r["toxic"] for r in found.join(known, "doc_id").select("doc_id", "toxic").distinct().collect()}  # at most max_examples
    scored = F.arrow_udf(_score(found.sparkSession.sparkContext.broadcast((index, own))), "struct<score: double, nearest: array<bigint>>")
    return found.select("doc_id", scored.asNondeterministic()(F.col("doc_id"), F.col("terms")).alias("s")).select("doc_id", "s.score", "s.nearest")
