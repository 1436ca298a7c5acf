"""A quality score from a sparse ensemble of rules over text statistics.

Shallow trees propose rules: every path from a root to a node is a conjunction of comparisons. A logistic
regression with a lasso penalty keeps few of them and weighs them. The fitted score is a plain column
expression, so it runs without a model at hand.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemart.session import materialize

Rule = tuple[tuple[str, str, float], ...]  # (feature, "<=" or ">", threshold), all of which must hold


def features(stats: Column) -> dict[str, Column]:
    """What the rules compare, from the statistics of ``text_stats``."""
    words, lines = F.greatest(stats["n_words"], F.lit(1)), F.greatest(stats["n_lines"], F.lit(1))
    return {
        "words": stats["n_words"].cast("double"),
        "word_length": stats["word_chars"] / words,
        "symbols_per_word": stats["n_symbols"] / words,
        "repeated_share": stats["n_repeat_words"] / words,
        "duplicate_line_share": stats["n_dup_lines"] / lines,
        "distinct_share": stats["n_distinct_words"] / words,
        "words_per_line": stats["n_words"] / lines,
        "sentence_ends_per_word": stats["n_sentence_ends"] / words,
        "upper_share": stats["n_upper_words"] / words,
        "digits_per_word": stats["n_digits"] / words,
    }


def tree_rules(description: str, names: list[str]) -> set[Rule]:
    """The rule of every node below the roots, from the text form of a tree or forest."""
    rules, path = set(), []
    for line in description.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth, feature, comparison, threshold = found.groups()
            path = [(d, c) for d, c in path if d < len(depth)]
            path.append((len(depth), (names[int(feature)], comparison, float(threshold))))
            rules.add(tuple(sorted({c for _, c in path})))
        elif "Tree" in line:
            path = []
    return rules


def holds(rule: Rule, values: dict[str, Column]) -> Column:
    """Whether a row meets all comparisons of a rule, as 1.0 or 0.0."""
    result = F.lit(True)
    for name, comparison, threshold in rule:
        result &= values[name] <= threshold if comparison == "<=" else values[name] > threshold
    return result.cast("double")


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    weights: dict[Rule, float]

    def score(self, values: dict[str, Column]) -> Column:
        """The probability of the label 1 as a column."""
        total = F.lit(self.intercept)
        for rule, weight in sorted(self.weights.items()):
            total += weight * holds(rule, values)
        return 1 / (1 + F.exp(-total))


@dataclass(frozen=True)
class FitPolicy:
    """``max_examples`` bounds the labelled rows learned from, the others shape the forest and the lasso."""

    max_examples: int = 200_000
    trees: int = 20
    depth: int = 3
    penalty: float = 0.002
    seed: int = 7


def fit(labelled: DataFrame, label: str, policy: FitPolicy | None = None) -> RuleEnsemble:
    """Fit rules to ``labelled`` (``doc_id``, the struct ``stats`` and a 0/1 ``label``; NULL: ignored).

    At most about ``policy.max_examples`` rows, chosen by a hash of their id, are learned from. Without
    rows of both labels there is nothing to learn; the score is then the smoothed share of 1.
    """
    policy = policy or FitPolicy()
    known = labelled.where(F.col(label).isin(0, 1))
    share = policy.max_examples / max(known.count(), policy.max_examples)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    values = features(F.col("stats"))
    measured = chosen.select(F.col(label).cast("double").alias("label"), *(v.alias(k) for k, v in values.items()))
    # a few small files: every pass of the fits below is a job over their partitions
    rows = materialize(measured, "rule-ensemble")
    n, good = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, n):
        share = (good + 1) / (n + 2)
        return RuleEnsemble(math.log(share / (1 - share)), {})
    forest = RandomForestClassifier(numTrees=policy.trees, maxDepth=policy.depth, seed=policy.seed, featureSubsetStrategy="0.5")
    model = forest.fit(rows.select("label", array_to_vector(F.array(*values)).alias("features")))
    rules = sorted(tree_rules(model.toDebugString, list(values)))
    columns = {name: F.col(name) for name in values}
    met = rows.select("label", F.array(*(holds(r, columns) for r in rules)).alias("met"))
    # Many rows meet the same rules: each such pattern is one weighted row. Few partitions suffice for at
    # most ``max_examples`` rows, and each pass of the fit starts a task for every one.
    patterns = met.groupBy("label", "met").agg(F.count("*").cast("double").alias("weight")).coalesce(8)
    # on 0/1 features of like meaning, one common penalty is wanted, not one per spread
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=policy.penalty, standardization=False, maxIter=60, weightCol="weight")
    fitted = lasso.fit(patterns.select("label", "weight", array_to_vector("met").alias("features")))
    return RuleEnsemble(float(fitted.intercept), {r: float(w) for r, w in zip(rules, fitted.coefficients, strict=True) if w})
