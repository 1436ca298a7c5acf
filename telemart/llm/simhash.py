"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint bit is set if it is set in over half the 64-bit hashes of a text's word shingles.
Fingerprints are cut into blocks; with ``max_bits + 3`` blocks, two that differ in at most
``max_bits`` bits agree in at least three whole blocks. Only fingerprints that share three blocks
with another one go on to the comparison of distances.

That comparison doesn't list the pairs of a bucket, which may hold a large part of all documents.
Two fingerprints differ in at most 2r bits exactly if some 64-bit value is at most r bits from both.
So each candidate is sent to all values within r bits; those that meet there (65 at most for r = 1)
are linked to one of them, after a check of the distance. This keeps every connection.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemart.llm.components import connected_components
from telemart.session import materialize

HASH_SEED = 42
BITS = 64


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit fingerprint of a text; 0 if it has no words.

    Only A-Z are lower-cased. Fewer words than a shingle make one shingle of them all.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(end + 1 for end in ends[:-1])]
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    last = ends[shingle_words - 1 :] or ends[-1:]
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts, last, strict=False)], "<u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):  # 4 MB of single bits at a time
        octets = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_of(text: Column, shingle_words: int) -> Column:
    def batch(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return F.arrow_udf(batch, "bigint").asNondeterministic()(text)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def block_masks(max_bits: int) -> list[int]:
    """Masks of every three blocks among ``max_bits + 3``."""
    n = max_bits + 3
    cuts = [BITS * i // n for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:], strict=False)]
    return [_signed(sum(chosen)) for chosen in combinations(blocks, 3)]


def similar_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` between ``rep`` values that connect all ``fp`` at most ``max_bits`` bits apart.

    ``fingerprints`` holds each ``fp`` once. Not every close pair gets a link of its own, but each is
    connected by a path of links between close fingerprints.
    """
    if max_bits % 2 or max_bits < 0:
        raise ValueError("max_bits must be even")
    blocks = F.array(*(F.struct(F.lit(i).alias("block"), F.col("fp").bitwiseAND(F.lit(m)).alias("value"))
                       for i, m in enumerate(block_masks(max_bits))))
    keyed = fingerprints.select("fp", "rep", F.inline(blocks))
    shared = keyed.groupBy("block", "value").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    candidates = keyed.join(shared, ["block", "value"], "left_semi").select("fp", "rep").distinct()
    flips = [_signed(sum(1 << b for b in bits)) for r in range(max_bits // 2 + 1) for bits in combinations(range(BITS), r)]
    near = F.transform(F.array(*map(F.lit, flips)), lambda flip: F.col("fp").bitwiseXOR(flip))
    met = (
        candidates.select(F.struct("rep", "fp").alias("member"), F.explode(near).alias("point"))
        .groupBy("point").agg(F.collect_list("member").alias("members")).where("size(members) > 1")
    )
    pairs = met.select(F.array_min("members").alias("x"), F.explode("members").alias("y"))
    close = F.bit_count(F.col("x.fp").bitwiseXOR(F.col("y.fp"))) <= max_bits
    return pairs.where(close & (F.col("x.rep") != F.col("y.rep"))).select(
        F.col("x.rep").alias("a"), F.col("y.rep").alias("b")
    ).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``doc_id, fp, component_id`` of every row: the smallest id reachable over close fingerprints.

    NULL and empty texts have fingerprint 0 and are linked like others. Rows without an id take part
    and get their group's id, NULL if no row of the group has one. Repeated rows stay repeated.
    """
    prints = materialize(docs.select("doc_id", fingerprint_of(F.col("text"), shingle_words).alias("fp")), "simhash")
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("rep"))
    components = connected_components(similar_links(distinct.where("rep is not null"), max_bits))
    groups = distinct.join(components, F.col("rep") == F.col("node"), "left").select(
        "fp", F.coalesce("component", "rep").alias("component_id")
    )
    return prints.join(groups, "fp").select("doc_id", "fp", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """The rows of ``docs``, unchanged, whose id is the smallest of their group.

    A row that repeats both id and text is kept once. Rows without an id can't be matched to their
    group and all stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    first = groups.where("doc_id is null or doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    rows = docs.join(first, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")
    return rows.dropDuplicates(["doc_id", "text"])
