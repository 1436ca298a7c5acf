"""Row-level operators: validation with reasons, first row per key, grain sums, windows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def computed_once(df: DataFrame, **values: Column) -> DataFrame:
    """Add columns that later steps read instead of computing them again.

    Spark moves a column's expression to where it is used, once for each use and for each element inside
    a lambda. It does not do so with generated columns.
    """
    packed = df.withColumn("_values", F.struct(*[value.alias(name) for name, value in values.items()]))
    return packed.withColumn("_values", F.explode(F.array("_values"))).select(*df.columns, "_values.*")


def validate_rows(df: DataFrame, rules: Mapping[str, Column], reasons: str = "reasons") -> DataFrame:
    """Add ``reasons``: the names of every rule the row breaks, in rule order.

    Each rule is a boolean Column that is true when the row is *invalid*; a NULL
    outcome passes (like a SQL CHECK). Valid rows get an empty array.
    """
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]
    return df.withColumn(reasons, F.filter(F.array(*flags), lambda r: r.isNotNull()))


def split_valid(df: DataFrame, reasons: str = "reasons") -> tuple[DataFrame, DataFrame]:
    """Split validated rows into (valid, rejected) by whether ``reasons`` is empty."""
    bad = F.size(F.col(reasons)) > 0
    return df.where(~bad), df.where(bad)


def any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def first_row_flag(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], null_safe: bool = False, flag: str = "is_first"
) -> DataFrame:
    """Add ``flag``: true for the earliest row (by ``order_by``) of each key.

    With ``null_safe=False`` every row with a NULL key part is its own key (flag true),
    as a unique index that treats NULLs as distinct would do.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    first = F.row_number().over(w) == 1
    if not null_safe:
        first = first | any_null(keys)
    return df.withColumn(flag, first)


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Keep the earliest row of each key (see ``first_row_flag``).

    A plain ``row_number() = 1`` filter, which Spark plans with a partial group limit
    before the shuffle, so each map task forwards at most one row per key.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    if null_safe:
        return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    with_nulls = df.where(any_null(keys))
    complete = df.where(~any_null(keys)).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return complete.drop("_rn").unionByName(with_nulls)


def sum_to_grain(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Grouped sums at a grain; NULL keys form their own groups, an all-NULL sum is NULL."""
    aggs = [F.sum(m).alias(m) for m in measures]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.groupBy(*keys).agg(*aggs)


def partition_total(df: DataFrame, measure: str, partition_by: Sequence[str], alias: str) -> DataFrame:
    """Add the sum of ``measure`` over each partition (whole partition, no ordering)."""
    return df.withColumn(alias, F.sum(measure).over(Window.partitionBy(*partition_by)))


def latest_snapshot(df: DataFrame, date_col: str) -> DataFrame:
    """Rows at the table's single latest ``date_col`` (not each group's latest).

    Written as a scalar subquery so that, on a table partitioned by ``date_col``, the
    filter prunes partitions at run time.
    """
    latest = df.select(F.max(date_col)).scalar()
    return df.where(F.col(date_col) == latest)
