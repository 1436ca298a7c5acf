"""Exact percentage arithmetic for the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def safe_percent(num: Column | str, den: Column | str) -> Column:
    """``num * 100 / den`` rounded half away from zero to 2 places, as decimal(38,2).

    Computed in integer arithmetic, ``(20000*|n| + |d|) div (2*|d|)`` hundredths, so the
    result is exact for any totals (a decimal division would round at a limited scale
    first and could round twice). A zero or NULL denominator, or a NULL numerator,
    gives NULL.
    """
    n = _as_column(num).cast("decimal(38,0)")
    d = _as_column(den).cast("decimal(38,0)")
    dd = F.abs(d)
    hundredths = F.call_function("div", F.lit(20000).cast("decimal(38,0)") * F.abs(n) + dd, F.lit(2) * dd)
    signed = F.when((F.signum(n) * F.signum(d)) < 0, -hundredths).otherwise(hundredths)
    return F.when(d != 0, (signed.cast("decimal(38,2)") / F.lit(100)).cast("decimal(38,2)"))


def share_pct(num: Column | str, den: Column | str) -> Column:
    """Unrounded ``num * 100 / den`` as a double, NULL when the denominator is 0."""
    d = _as_column(den)
    return F.when(d != 0, _as_column(num).cast("double") * 100.0 / d.cast("double"))
