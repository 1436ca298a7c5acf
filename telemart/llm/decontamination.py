"""Benchmark items that occur in documents, exactly or with a bounded number of changed characters.

Texts are compared by their lower-cased words joined by single spaces. An item of n characters may
have e = n * ``max_error_rate`` edits (inserted, deleted or replaced characters). Cut into e + 1
pieces, at least one piece is untouched, so an automaton over all pieces finds every candidate place.
Neighbouring pieces rule out most chance hits: taken in twos (and one three), some group has fewer
errors than pieces, so beside an untouched piece another one has half of itself intact. What is
left is measured with Myers' bit-parallel edit distance. Short items may have no edits and must stand there as whole words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Items are sent to all tasks, at most about this many characters at a time; more take further passes.
CHARS_A_PASS = 16_000_000


def normalized(text: str | None) -> str:
    return " ".join(re.findall(r"\w+", (text or "").casefold()))


def grams(text: str) -> Iterator[tuple[str, ...]]:
    """All strings of three characters in a text."""
    return zip(text, text[1:], text[2:], strict=False)


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """The least edit distance of ``pattern`` to any part of ``text``, and where that part ends."""
    top, full = 1 << (len(pattern) - 1), (1 << len(pattern)) - 1
    places: dict[str, int] = {}
    for i, char in enumerate(pattern):
        places[char] = places.get(char, 0) | 1 << i
    plus, minus, distance = full, 0, len(pattern)
    best, best_end = distance, 0
    for end, char in enumerate(text, 1):
        equal = places.get(char, 0)
        vertical = equal | minus
        equal |= ((equal & plus) + plus) ^ plus
        up, down = minus | ~(equal | plus) & full, plus & equal
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(vertical | up) & full, up & vertical
        if distance < best:
            best, best_end = distance, end
    return best, best_end


def beside(text: str, cuts: list[int]) -> list[list[tuple[int, int, str, str]]]:
    """For each piece of an item, the others of its group: their start and end from its own start, and their halves.

    Pieces lie between neighbouring ``cuts``. Groups have two pieces, the last one three if their number is odd.
    """
    n = len(cuts) - 1
    others = []
    for k in range(n):
        first = min(k - k % 2, max(n - 2 - n % 2, 0))
        group = range(first, n if first + 3 >= n else first + 2)
        found = []
        for j in group:
            if j != k:
                start, end = cuts[j], cuts[j + 1]
                middle = (start + end) // 2
                found.append((start - cuts[k], end - cuts[k], text[start:middle], text[middle:end]))
        others.append(found)
    return others


class LeakFinder:
    """Finds items, given as (item_id, normalized text), in texts; those under ``min_chars`` only as they are."""

    def __init__(self, items: list[tuple[int, str]], max_error_rate: float, min_chars: int = 0):
        self.min_chars = min_chars
        self.items = [(key, text, int(len(text) * max_error_rate) if len(text) >= min_chars else 0) for key, text in items]
        pieces: dict[str, list[tuple]] = {}  # (item, offset in it, neighbours)
        for i, (_, text, errors) in enumerate(self.items):
            cuts = [len(text) * k // (errors + 1) for k in range(errors + 2)]
            for start, end, others in zip(cuts, cuts[1:], beside(text, cuts), strict=False):
                pieces.setdefault(text[start:end], []).append((i, start, others))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def candidates(self, text: str) -> Iterator[tuple[int, int, int]]:
        """(item, first, last): each item with the stretch of likely starts, hits close by merged."""
        starts: dict[int, list[int]] = {}
        for end, (length, places) in self.automaton.iter(text):
            at = end + 1 - length
            for i, offset, others in places:
                for first, last, left, right in others:
                    near = text[max(0, at + first - 2) : max(0, at + last + 2)]  # at most two errors lie between
                    if left in near or right in near:
                        break
                else:
                    if others:
                        continue
                starts.setdefault(i, []).append(at - offset)
        for i, found in starts.items():
            found.sort()
            first = last = found[0]
            for start in found[1:]:
                if start > last + self.items[i][2]:
                    yield i, first, last
                    first = start
                last = start
            yield i, first, last

    def leaks(self, text: str | None) -> list[dict]:
        """The items in a text, each once at its best place."""
        text = normalized(text)
        best: dict[int, tuple[int, int]] = {}
        for i, first, last in self.candidates(text) if self.items else ():
            _, item, errors = self.items[i]
            if len(item) < self.min_chars:  # without errors, every hit comes by itself
                end = first + len(item)
                if text[max(0, first - 1) : first] in ("", " ") and text[end : end + 1] in ("", " "):
                    best.setdefault(i, (0, end))
                continue
            start = max(0, first - errors)
            window = text[start : last + len(item) + errors]
            if len(set(grams(item)).difference(grams(window))) > 3 * errors:
                continue  # an edit changes at most three of an item's three-character strings
            distance, end = best_match(item, window)
            if distance <= errors and distance < best.get(i, (errors + 1, 0))[0]:
                best[i] = distance, start + end
        return [
            {"item_id": self.items[i][0], "distance": d, "passage": text[max(0, end - len(self.items[i][1])) : end]}
            for i, (d, end) in sorted(best.items())
        ]


LEAK_TYPE = "array<struct<item_id: bigint, distance: int, passage: string>>"
LEAKS = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32()), ("passage", pa.string())]))


def _scan(shared: Broadcast, max_error_rate: float, min_chars: int) -> Callable:
    def batches(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = LeakFinder(shared.value, max_error_rate, min_chars)
        for texts in parts:
            yield pa.array([finder.leaks(t.as_py()) for t in texts], LEAKS)

    return batches


def leaks_of(text: Column, benchmark: DataFrame, max_error_rate: float = 0.1, min_chars: int = 40) -> Column:
    """An array of the benchmark items found in ``text``: item_id, distance and the passage.

    ``benchmark`` has ``item_id`` and ``text``. Items of fewer than ``min_chars`` characters
    are found only unchanged and as whole words. Single words that short, and NULL or empty items, don't
    tell a leak from ordinary text and are not searched for. A NULL text has no leaks.
    """
    items = benchmark.where("text is not null").select("item_id", "text")
    total = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    passes = math.ceil(total / CHARS_A_PASS) or 1
    found = []
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()  # bounded by CHARS_A_PASS
        known = [(row["item_id"], normalized(row["text"])) for row in part]
        known = sorted({x for x in known if len(x[1]) >= min_chars or " " in x[1]}, key=lambda x: (x[0] is None, x))
        shared = items.sparkSession.sparkContext.broadcast(known)

        scan = F.arrow_udf(_scan(shared, max_error_rate, min_chars), LEAK_TYPE).asNondeterministic()
        found.append(scan(text))
    return F.concat(*found)


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, unchanged, in which no benchmark item was found."""
    rows = docs.select(F.struct("*").alias("row"), leaks_of(F.col("text"), benchmark, **options).alias("leaks"))
    return rows.where(F.size("leaks") == 0).select("row.*")
