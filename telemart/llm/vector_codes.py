"""Compression of vectors into short codes: each part of a vector becomes the index of a codebook entry.

The codebooks come from Lloyd's algorithm on integers, so results don't depend on the order of sums.
Parts live where their entry lives: a partition holds the members of some (position, entry, salt), with
more salts for larger entries. Every round, each task assigns its resident parts anew; only parts whose
entry changed are shuffled to their new owner before the next round. Sums for an entry are made
where its members are, so little more than one row per entry and task meets in the shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemart.session import materialize

LARGEST = 2**27  # of a scaled component: squared distances of 256 components still fit 64 bits
EXACT = 2**20  # below this, distances are exact in double precision too


@dataclass(frozen=True)
class CodePolicy:
    """``members_per_owner``: a larger entry is spread over several owners of about this many members."""

    parts: int = 4
    entries: int = 256
    rounds: int = 4
    scale: int = 1024
    members_per_owner: int = 200


@dataclass
class Compressed:
    """``codes`` has ``vec_id, label, code, error``; ``codebooks`` is an array (part, entry, component)."""

    codes: DataFrame
    codebooks: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components in order, in decimals joined by commas."""
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


def scaled(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down; beyond 2^27, the nearest such value."""
    limit = F.lit(float(LARGEST))
    return F.transform(vector, lambda x: F.floor(F.greatest(-limit, F.least(limit, x.cast("double") * scale))).cast("int"))


def usable_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, vector`` with integer components, without vectors that are NULL, empty or not all finite."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(~bad & (F.size("embedding") > 0)).select("vec_id", "label", scaled(F.col("embedding"), scale).alias("vector"))


def nearest(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts`` the nearest entry, the first of equals, and the squared distance."""
    small = max(np.abs(parts).max(initial=0), np.abs(codebook).max(initial=0)) < EXACT
    kind = np.float64 if small else np.int64
    rows, book = parts.astype(kind), codebook.astype(kind)
    squares = (book * book).sum(axis=1) - 2 * (rows @ book.T)
    chosen = squares.argmin(axis=1)
    return chosen, squares[np.arange(len(rows)), chosen].astype(np.int64) + (rows * rows).sum(axis=1).astype(np.int64)


def _assign(codebooks: np.ndarray):
    """A task that gives every part its nearest entry and says whether that is a new one."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch.column(name) for name in batch.schema.names}
            position = columns["position"].to_numpy()
            old = columns["entry"].to_numpy()
            parts = columns["part"].flatten().to_numpy().reshape(len(batch), codebooks.shape[2])
            entry, error = np.zeros(len(batch), np.int32), np.zeros(len(batch), np.int64)
            for p in np.unique(position):
                here = np.flatnonzero(position == p)
                for rows in np.array_split(here, len(here) // 10_000 + 1):
                    entry[rows], error[rows] = nearest(parts[rows], codebooks[p])
            columns |= {"entry": pa.array(entry), "error": pa.array(error), "moved": pa.array(entry != old)}
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return task


MEMBER = "row long, vec_id long, label int, position int, part array<int>, entry int, error long, moved boolean"


def _settled(members: DataFrame, sizes: dict[tuple[int, int], int], policy: CodePolicy) -> DataFrame:
    """The members where they are, but for those with a new entry, which go to its owners."""
    owners = [(p, e, n // policy.members_per_owner + 1) for (p, e), n in sizes.items()]
    owners = F.broadcast(members.sparkSession.createDataFrame(owners, "position int, entry int, owners int"))  # a row per entry
    salt = F.pmod(F.xxhash64("row"), F.col("owners"))
    moved = members.where("moved").join(owners, ["position", "entry"]).withColumn("salt", salt)
    return members.where("not moved").unionByName(moved.repartition("position", "entry", "salt").select(*members.columns))


def _codebooks_of(members: DataFrame, codebooks: np.ndarray) -> tuple[np.ndarray, dict[tuple[int, int], int]]:
    """Each entry's mean member, rounded down, and its number of members; unused entries stay."""
    sums = [F.sum(F.col("part")[i]).alias(f"s{i}") for i in range(codebooks.shape[2])]
    new, sizes = codebooks.copy(), {}
    for p, e, n, *total in members.groupBy("position", "entry").agg(F.count("*"), *sums).collect():  # a row per entry
        new[p, e], sizes[p, e] = [t // n for t in total], n
    return new, sizes


def compress(vectors: DataFrame, policy: CodePolicy | None = None) -> Compressed:
    """Codes of the vectors in ``vectors`` (``vec_id, embedding, label``), and the codebooks.

    The codebooks start as the vectors with the smallest ids; fewer vectors make fewer entries. Vectors
    that are NULL, empty or not all finite are left out, as are those with another number of components
    than the vector with the smallest id. NULL ids come last; repeated rows each get a code. The number of components must be
    a multiple of ``policy.parts``.
    """
    policy = policy or CodePolicy()
    kept = usable_vectors(vectors, policy.scale)
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(policy.entries).collect()  # one row per entry
    size = len(first[0].vector) if first else policy.parts
    if size % policy.parts:
        raise ValueError(f"{size} components can't be cut into {policy.parts} equal parts")
    width = size // policy.parts
    start = [row.vector for row in first if len(row.vector) == size]
    codebooks = np.array(start, np.int64).reshape(len(start), policy.parts, width).transpose(1, 0, 2)
    cut = F.array(*(F.slice("vector", 1 + p * width, width) for p in range(policy.parts)))
    members = kept.where(F.size("vector") == size).withColumn("row", F.monotonically_increasing_id()).select(
        "row", "vec_id", "label", F.posexplode(cut).alias("position", "part"), F.lit(-1).alias("entry"),
        F.lit(0).cast("long").alias("error"), F.lit(True).alias("moved"),
    )
    for _ in range(policy.rounds):
        members = materialize(members.mapInArrow(_assign(codebooks), MEMBER), "vector-codes")
        codebooks, sizes = _codebooks_of(members, codebooks)
        if sizes:
            members = _settled(members, sizes, policy)
    final = members.mapInArrow(_assign(codebooks), MEMBER)
    entries = F.array_sort(F.collect_list(F.struct("position", "entry")))
    code = F.array_join(F.transform(entries, lambda e: F.lower(F.lpad(F.hex(e["entry"]), 2, "0"))), "")
    codes = final.groupBy("row").agg(
        F.first("vec_id").alias("vec_id"), F.first("label").alias("label"), code.alias("code"), F.sum("error").alias("error")
    )
    return Compressed(codes.drop("row"), codebooks)


def with_label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the error of all vectors with an equal label; NULL equals NULL."""
    totals = materialize(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "vector-codes")
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of"))).drop("of")
