"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def spread_if_narrow(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-repartition ``df`` by ``cols`` when its scan yields fewer splits than the
    cluster has task slots.

    A landed table held in one file with one row group is read by a single task, which
    would then parse every line alone. Large inputs already arrive in many splits and
    pass through untouched, so no shuffle is added at scale.
    """
    try:
        slots = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (for example Spark Connect): leave the plan as is.
        return df
    if splits >= slots:
        return df
    return df.repartition(slots, *cols)


def deal_out(df: DataFrame, size: int, per_task: int, *cols: Column | str) -> DataFrame:
    """Hash-repartition ``df`` by ``cols`` so that a task gets about ``per_task`` of its ``size`` units of work.

    Compressed rows that are unfolded after reading fill far more memory than the file splits they come
    from. Input that fits one task's share passes through untouched.
    """
    if size <= per_task:
        return df
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, -(-size // per_task)), *cols)
