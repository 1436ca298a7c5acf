"""Word, symbol and repetition statistics of whole texts.

A word is a run of characters other than the ASCII white space characters (space, tab, line
feed, vertical tab, form feed, carriage return). A NULL text counts as an empty one.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

FIELDS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_distinct_words", "n_lines", "n_sentence_ends", "n_upper_words", "n_digits",
)


def repeated_window_words(words: list, width: int = 3) -> int:
    """How many words lie in a window of ``width`` words that occurs at least twice."""
    windows = list(zip(*(words[i:] for i in range(width)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    total = end = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            total += start + width - max(start, end)
            end = start + width
    return total


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The statistics named in ``FIELDS`` of one text."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()  # bytes split at ASCII white space only
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
        len(set(words)),
        len(lines),
        sum(map(text.count, ".!?")),
        sum(map(bytes.isupper, words)),
        sum(map(text.count, "0123456789")),
    )


def statistics_of(text: Column) -> Column:
    """A struct column with one long per name in ``FIELDS``."""

    def batch(texts: pa.Array) -> pa.Array:
        rows = [text_statistics(t.as_py()) for t in texts]
        columns = list(zip(*rows, strict=True)) if rows else [()] * len(FIELDS)
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(FIELDS))

    schema = ", ".join(f"{name} long" for name in FIELDS)
    # nondeterministic: keeps the optimizer from running it again for every use of a field
    return F.arrow_udf(batch, f"struct<{schema.replace(' long', ': bigint')}>").asNondeterministic()(text)
