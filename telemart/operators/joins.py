"""Join operators: size-checked broadcasts, surrogate keys, foreign keys, key exclusion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest side (rows) that may be broadcast. Dimensions in this warehouse are bounded
# (27 states, 6 operators, ~5,600 municipalities, one layout row per archive member),
# far below this; beyond it the join falls back to a shuffle join, with adaptive
# execution splitting skewed partitions.
MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it holds at most ``max_rows`` rows.

    The count is an action, so pass a side that is cheap to count (a dimension table or
    a checkpointed summary).
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def lookup_surrogate_key(
    df: DataFrame, dim: DataFrame, on: str | Sequence[str], key: str | Sequence[str]
) -> DataFrame:
    """Attach the dimension's surrogate ``key`` by natural key ``on``; unmatched rows drop."""
    on = [on] if isinstance(on, str) else list(on)
    key = [key] if isinstance(key, str) else list(key)
    return df.join(bounded_broadcast(dim.select(*on, *key)), on, "inner")


def _null_safe_condition(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k]) if null_safe else (left[k] == right[k])
        cond = c if cond is None else (cond & c)
    return cond


def exclude_existing_keys(
    df: DataFrame, target: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Rows of ``df`` whose key is not stored in ``target`` (a left anti join).

    With ``null_safe=False`` a key with a NULL part never matches, so such rows always
    pass; with ``null_safe=True`` NULL equals NULL.
    """
    stored = target.select(*keys)
    if not null_safe:
        return df.join(stored, list(keys), "left_anti")
    return df.join(stored, _null_safe_condition(df, stored, keys, True), "left_anti")


def keys_already_stored(
    df: DataFrame, target: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Rows of ``df`` whose key is already in ``target`` (a left semi join)."""
    stored = target.select(*keys)
    if not null_safe:
        return df.join(stored, list(keys), "left_semi")
    return df.join(stored, _null_safe_condition(df, stored, keys, True), "left_semi")


def foreign_key_check(
    df: DataFrame, dim: DataFrame, on: str, flag: str, dim_key: str | None = None, seed: bool = False
) -> DataFrame:
    """Add boolean ``flag``: whether ``df[on]`` exists in ``dim`` (NULL keys give false).

    One left join against the distinct dimension keys, broadcast after a size check;
    ``seed=True`` marks a fixed seed table (27 states, 6 operators), broadcast directly.
    """
    dim_key = dim_key or on
    keys = dim.select(F.col(dim_key).alias("_fk_key")).distinct().withColumn("_fk_hit", F.lit(True))
    joined = df.join(F.broadcast(keys) if seed else bounded_broadcast(keys), df[on] == F.col("_fk_key"), "left")
    return joined.withColumn(flag, F.coalesce(F.col("_fk_hit"), F.lit(False))).drop("_fk_key", "_fk_hit")
