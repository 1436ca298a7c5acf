"""Removing long byte strings that occur more than once in a corpus.

Every byte covered by a string of ``length`` bytes that also starts anywhere else, in the same document
or another, goes. Texts are cut into stretches around content-chosen anchors (``anchors``), so a repeated
string lies in stretches with equal anchors. Only those are looked at further:

1. Anchors that occur once are dropped, after counting them with partial sums.
2. If all stretches of an anchor are equal, all their bytes are repeated.
3. Otherwise the different stretches of an anchor are compared by sorting them (``suffix_sort``). Anchors
   with very many different stretches are not gathered in one task: every window of theirs is hashed and
   counted instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemart.llm.anchors import Stretches
from telemart.llm.suffix_sort import shared_windows
from telemart.session import materialize

ANCHOR_SHARE = 0.24  # of the length: shorter anchors make fewer but more alike stretches
SORTED_STRETCHES = 4096  # of one anchor that one task sorts
ROWS_A_SORT = 4096


def _row_key() -> Column:
    """Names a row by its content, as ids may repeat."""
    return F.xxhash64("doc_id", "text")


def _find_stretches(length: int):
    names = ["key", "start", "windows", "place", "anchor", "content"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Stretches(length, int(length * ANCHOR_SHARE))
        for batch in batches:
            keys, found = batch.column(0).to_numpy(), [finder.find(t.as_py().encode()) for t in batch.column(1)]
            if found:
                start, windows, place, anchor, content = np.concatenate(found, axis=1)
                columns = [np.repeat(keys, [f.shape[1] for f in found]), start, windows, place - start, anchor, content]
                yield pa.RecordBatch.from_arrays([pa.array(c).cast(t) for c, t in zip(columns, types, strict=True)], names=names)

    return task


def _cut_stretches(length: int):
    """From (text, stretches of it) to one row per stretch with its bytes."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (s["anchor"], s["content"], s["place"], text[s["start"] : s["start"] + s["windows"] + length - 1])
                for text, wanted in ((t.as_py().encode(), w.as_py()) for t, w in zip(*batch.columns, strict=True))
                for s in wanted
            ]
            columns = list(zip(*rows, strict=True)) or [()] * 4
            types = [pa.int64(), pa.int64(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["anchor", "content", "place", "bytes"])

    return task


def _compare_stretches(length: int):
    """From stretches sorted by anchor to the parts of each that another stretch shares."""

    def compare(rows: list[tuple]) -> pa.RecordBatch:
        before = [data[:place][::-1] for *_, place, data in rows]
        after = [data[place:] for *_, place, data in rows]
        parts = [
            (anchor, content, place - left, place + right)
            for (anchor, content, place, _), found in zip(rows, shared_windows(before, after, length), strict=True)
            for left, right in found
        ]
        columns = list(zip(*parts, strict=True)) or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["anchor", "content", "first", "last"])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if len(rows) >= ROWS_A_SORT and row[0] != rows[-1][0]:
                    yield compare(rows)
                    rows = []
                rows.append(row)
        yield compare(rows)

    return task


def _count_windows(stretches: DataFrame, length: int) -> DataFrame:
    """The same parts as ``_compare_stretches`` finds, from counts of all windows."""
    windows = stretches.select("anchor", "content", F.explode(F.sequence(F.lit(0), F.length("bytes") - length)).alias("at"), "bytes")
    data = F.substring("bytes", F.col("at") + 1, F.lit(length))
    windows = windows.select("anchor", "content", F.col("at").cast("long"), F.xxhash64(data).alias("h1"), F.xxhash64(F.lit(1), data).alias("h2"))
    shared = windows.groupBy("anchor", "h1", "h2").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return windows.join(shared, ["anchor", "h1", "h2"], "left_semi").select("anchor", "content", F.col("at").alias("first"), (F.col("at") + length).alias("last"))


def repeated_parts(docs: DataFrame, length: int = 200) -> DataFrame:
    """``key, first, last``: byte ranges, possibly overlapping, that cover all repeated strings."""
    texts = docs.where(F.octet_length("text") >= length)
    stretches = texts.select(_row_key(), "text").mapInArrow(
        _find_stretches(length), "key long, start long, windows int, place int, anchor long, content long"
    )
    counts = stretches.groupBy("anchor").agg(F.count("*").alias("n"), F.min("content").alias("a"), F.max("content").alias("b"))
    # written first, so that the join below reads plain tables and can split a very frequent anchor
    counts = materialize(counts.where("n > 1").select("anchor", (F.col("a") != F.col("b")).alias("mixed")), "repeats")
    repeated = materialize(stretches.join(counts, "anchor"), "repeats")
    equal = repeated.where("not mixed").select("key", F.col("start").alias("first"), (F.col("start") + F.col("windows") + (length - 1)).alias("last"))

    mixed = repeated.where("mixed")
    one_each = mixed.groupBy("anchor", "content").agg(F.min(F.struct("key", "start", "windows", "place")).alias("at"))
    wanted = one_each.select("at.key", F.struct("anchor", "content", "at.start", "at.windows", "at.place").alias("s")).groupBy("key").agg(F.collect_list("s").alias("wanted"))
    cut = texts.select(_row_key().alias("key"), "text").join(wanted, "key").select("text", "wanted").mapInArrow(
        _cut_stretches(length), "anchor long, content long, place int, bytes binary"
    )
    cut = materialize(cut, "repeats")  # rows that occur twice give their stretches twice
    many = cut.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > SORTED_STRETCHES).select("anchor")
    few = cut.join(many, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
    parts = few.mapInArrow(_compare_stretches(length), "anchor long, content long, first long, last long").union(
        _count_windows(cut.join(many, "anchor", "left_semi").dropDuplicates(["anchor", "content"]), length)
    )
    # a stretch that occurs as a whole more than once is repeated, whatever the others share with it
    copies = mixed.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.first("windows").alias("w")).where("n > 1")
    parts = parts.union(copies.select("anchor", "content", F.lit(0).cast("long"), (F.col("w") + (length - 1)).cast("long")))
    spans = materialize(parts.groupBy("anchor", "content").agg(F.collect_set(F.struct("first", "last")).alias("parts")), "repeats")
    unequal = mixed.join(spans, ["anchor", "content"]).select("key", "start", F.inline("parts")).select(
        "key", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last")
    )
    return equal.union(unequal)


def merged(parts: list[dict] | None) -> list[tuple[int, int]]:
    """Overlapping or touching ranges joined, in order."""
    spans: list[tuple[int, int]] = []
    for first, last in sorted((p["first"], p["last"]) for p in parts or ()):
        if spans and first <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(last, spans[-1][1])
        else:
            spans.append((first, last))
    return spans


CUT = pa.struct([("text", pa.string()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())])


def _cut(texts: pa.Array, parts: pa.Array) -> pa.Array:
    rows = []
    for text, found in zip(texts, parts, strict=True):
        data, spans = (text.as_py() or "").encode(), merged(found.as_py())
        kept = b"".join(data[a:b] for a, b in zip([0, *(s[1] for s in spans)], [*(s[0] for s in spans), len(data)], strict=True))
        digest = hashlib.sha256(kept).hexdigest()
        rows.append((kept.decode("utf-8", "ignore"), len(data), len(data) - len(kept), len(spans), digest))
    return pa.array([dict(zip(CUT.names, row, strict=True)) for row in rows], CUT)


def cut_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``row, cut``: each row of ``docs`` and what is left of its text.

    ``cut`` has the kept ``text`` (characters that a cut splits are dropped), ``n_bytes`` of the whole text,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept_sha256`` of the kept bytes. A NULL text
    counts as empty. All copies of a repeated string go, none is kept.
    """
    parts = repeated_parts(docs, length).groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("parts"))
    rows = docs.select(_row_key().alias("key"), F.struct("*").alias("row")).join(parts, "key", "left")
    kind = "struct<text: string, n_bytes: bigint, n_removed: bigint, n_spans: bigint, kept_sha256: string>"
    cut = F.arrow_udf(_cut, kind).asNondeterministic()
    return rows.select("row", cut(F.col("row.text"), F.col("parts")).alias("cut"))


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with repeated strings cut out of ``text``; ``n_chars``, if there, follows the new text."""
    cut = cut_repeats(docs, length)
    new = {"text": F.when(F.col("row.text").isNotNull(), F.col("cut.text")), "n_chars": F.length("cut.text").cast("long")}
    return cut.select(*(new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns))
