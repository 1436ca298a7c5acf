"""Quality rules whose cutoffs carry a guarantee on how many good documents they reject.

Fixed base rules drop documents that are too short or mostly repetition. On top, every stratum gets
one rule: a cutoff for some or all of the measures in ``MEASURES``. A rule is admissible if an exact
binomial test on labelled good documents shows that it rejects at most ``max_false_rejection`` of
them. The tests run from the most lenient rule towards stricter ones and stop at the first that
fails, so the whole walk costs one test. Each set of measures has its own walk, whose order only bad
documents decide, so that the good ones stay a fair test; a Bonferroni correction covers all walks.
Among admissible rules, the one with the best trade of bad against good documents is taken.

Strata are length classes. Those with too few good labels for a test are pooled with a neighbour,
and the bound then holds for the pooled classes.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemart.llm.text_stats import statistics_of

# Candidate cutoffs, from lenient to strict. A document is rejected above its cutoff.
MEASURES: dict[str, tuple[float, ...]] = {
    "symbols_per_word": (3.0, 2.0, 1.5, 1.0, 0.8, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.05),
    "repeated_share": (0.5, 0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1),
    "duplicate_line_share": (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2),
}
# Upper ends, in words, of the length classes; the last class is open.
LENGTH_CLASSES = (150, 400, 1200)
# Sets of measures, by position, that a rule may use.
MEASURE_SETS = [s for n in range(1, len(MEASURES) + 1) for s in combinations(range(len(MEASURES)), n)]
# For each measure, the number of its cutoff counted from 1: of a rule the one in use (0: none), of a
# document the first that it is above.
Levels = tuple[int, ...]


@dataclass(frozen=True)
class RiskPolicy:
    """What the cutoffs must guarantee, and what a wrongly rejected document costs."""

    max_false_rejection: float = 0.02
    error_probability: float = 0.05
    good_document_cost: float = 5.0
    spare_rejections: int = 2  # a stratum has labels enough for a rule that rejects so many good ones to pass


def base_failed(stats: Column) -> Column:
    """Whether a document has under 50 words or over half its words in repeated windows."""
    words, repeated = stats["n_words"], stats["n_repeat_words"]
    return (words < 50) | (100 * repeated > 50 * words)


def measures(stats: Column) -> dict[str, Column]:
    words, lines = F.greatest(stats["n_words"], F.lit(1)), F.greatest(stats["n_lines"], F.lit(1))
    return {
        "symbols_per_word": stats["n_symbols"] / words,
        "repeated_share": stats["n_repeat_words"] / words,
        "duplicate_line_share": stats["n_dup_lines"] / lines,
    }


def stratum(stats: Column) -> Column:
    """The length class of a document: 0 for the shortest."""
    return sum((stats["n_words"] >= bound).cast("int") for bound in LENGTH_CLASSES)


def binomial_tail(errors: int, trials: int, rate: float) -> float:
    """The probability of at most ``errors`` in ``trials`` at the given error rate."""
    if errors >= trials:
        return 1.0
    log_term = trials * math.log1p(-rate)
    total = math.exp(log_term)
    for i in range(1, errors + 1):
        log_term += math.log((trials - i + 1) / i) + math.log(rate) - math.log1p(-rate)
        total += math.exp(log_term)
    return min(1.0, total)


def choose_cutoff[T](
    cutoffs: Sequence[T], good: list[int], bad: list[int], n_good: int, policy: RiskPolicy, tests: int, share: float
) -> T | None:
    """The best admissible cutoff or rule, or None. ``good`` and ``bad`` count documents above each."""
    best, best_gain = None, 0.0
    for cutoff, lost, caught in zip(cutoffs, good, bad, strict=True):
        if binomial_tail(lost, n_good, share) > policy.error_probability / tests:
            break
        gain = caught - policy.good_document_cost * lost
        if gain > best_gain:
            best, best_gain = cutoff, gain
    return best


def pooled_classes(n_good: list[int], policy: RiskPolicy) -> list[range]:
    """Runs of neighbouring length classes, each with good labels enough for a test if there are so many."""
    level = policy.error_probability / (len(n_good) * len(MEASURE_SETS))
    pools = [range(i, i + 1) for i in range(len(n_good))]
    size = lambda pool: sum(n_good[i] for i in pool)
    while len(pools) > 1:
        least = min(range(len(pools)), key=lambda k: size(pools[k]))
        n = size(pools[least])
        if binomial_tail(policy.spare_rejections, n, policy.max_false_rejection) <= level:
            break
        other = min((k for k in (least - 1, least + 1) if 0 <= k < len(pools)), key=lambda k: size(pools[k]))
        first, last = sorted((least, other))
        pools[first : last + 1] = [range(pools[first].start, pools[last].stop)]
    return pools


def rejected(levels: Counter, rule: Levels) -> int:
    """How many documents a rule rejects; ``levels`` counts them by the first cutoff each is above."""
    return sum(n for of, n in levels.items() if any(map(int.__le__, of, rule)))


def stricter_rules(bad: Counter, used: tuple[int, ...]) -> Iterator[Levels]:
    """Ever stricter rules over the ``used`` measures, until no cutoff catches further bad documents.

    The measure that catches most for each step is tightened first.
    """
    rule, left, cutoffs = [0] * len(MEASURES), bad, list(MEASURES.values())
    while True:
        left = Counter({of: n for of, n in left.items() if not any(map(int.__le__, of, rule))})
        best, measure, goal = 0.0, 0, 0
        for m in used:
            caught, at_level = 0, Counter()
            for of, n in left.items():
                at_level[of[m]] += n
            for level in range(rule[m] + 1, len(cutoffs[m]) + 1):
                caught += at_level[level]
                if caught / (level - rule[m]) > best:
                    best, measure, goal = caught / (level - rule[m]), m, level
        if not best:
            return
        while rule[measure] < goal:
            rule[measure] += 1
            yield tuple(rule)


def choose_rule(good: Counter, bad: Counter, policy: RiskPolicy, strata: int) -> Levels:
    """The best admissible rule over any set of measures; all zeros if there is none."""
    gain = lambda rule: rejected(bad, rule) - policy.good_document_cost * rejected(good, rule)
    found = [(0,) * len(MEASURES)]
    for used in MEASURE_SETS:
        rules = list(stricter_rules(bad, used))
        lost, caught = ([rejected(docs, rule) for rule in rules] for docs in (good, bad))
        tests = strata * len(MEASURE_SETS)
        rule = choose_cutoff(rules, lost, caught, good.total(), policy, tests, policy.max_false_rejection)
        if rule:
            found.append(rule)
    return max(found, key=gain)


def select_cutoffs(stats: DataFrame, labels: DataFrame, policy: RiskPolicy | None = None) -> dict[tuple[int, str], float]:
    """Cutoffs by (length class, measure) from every labelled document that passes the base rules.

    ``stats`` is what ``with_statistics`` returns; ``labels`` has ``doc_id`` and ``quality`` (1:
    good, 0: bad, NULL: ignored). Copies of a text count once. Only counts per
    class and cutoffs reach the driver. A class with few good labels shares a test with its neighbours, and
    the guarantee then holds for these classes taken together, not for each; a class without any gets no cutoff. If all classes
    together have too few labels for the guarantee, there are no cutoffs and only the base rules apply.
    """
    policy = policy or RiskPolicy()
    labelled = stats.join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id").where(
        ~base_failed(F.col("stats"))
    ).dropDuplicates(["text_hash", "quality"])
    values = measures(F.col("stats"))
    levels = [sum(((values[name] <= c).cast("int") for c in cs), F.lit(1)).alias(name) for name, cs in MEASURES.items()]
    counts = labelled.groupBy(stratum(F.col("stats")).alias("stratum"), "quality", *levels).agg(F.count("*").alias("n"))
    classes = range(len(LENGTH_CLASSES) + 1)
    seen = {(level, quality): Counter() for level in classes for quality in (0, 1)}
    for row in counts.collect():  # at most 8 times the combinations of cutoffs, about 10,000
        seen[row["stratum"], row["quality"]][tuple(row[name] for name in MEASURES)] = row["n"]
    pools = pooled_classes([seen[level, 1].total() for level in classes], policy)
    chosen = {}
    for pool in pools:
        bad, good = (sum((seen[level, quality] for level in pool), Counter()) for quality in (0, 1))
        for (name, cutoffs), strictness in zip(MEASURES.items(), choose_rule(good, bad, policy, len(pools)), strict=True):
            if strictness:
                chosen |= {(level, name): cutoffs[strictness - 1] for level in pool if seen[level, 1]}
    return chosen


def kept(stats: Column, cutoffs: dict[tuple[int, str], float]) -> Column:
    """Whether a document passes the base rules and every cutoff of its length class."""
    values, level = measures(stats), stratum(stats)
    verdict = ~base_failed(stats)
    for (of, name), cutoff in sorted(cutoffs.items()):
        verdict &= ~((level == of) & (values[name] > cutoff))
    return verdict


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, the statistics and a hash of the text of every document; a NULL text counts as empty."""
    return docs.select("doc_id", statistics_of(F.col("text")).alias("stats"), F.xxhash64("text").alias("text_hash"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, policy: RiskPolicy | None = None) -> DataFrame:
    """The rows of ``docs``, unchanged, that pass the base rules and the chosen cutoffs.

    Texts are measured twice, once to choose cutoffs and once to apply them, which costs less than
    shuffling or storing them. An empty table gives an empty result.
    """
    cutoffs = select_cutoffs(with_statistics(docs), labels, policy)
    rows = docs.select(F.struct("*").alias("row"), statistics_of(F.col("text")).alias("stats"))
    return rows.where(kept(F.col("stats"), cutoffs)).select("row.*")
