"""Member selection: which archive members the loads read (by member name and year window)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemart import presets


def service_of(archive: Column | str, markers: Sequence[tuple[str, str]] = presets.SERVICE_MARKERS) -> Column:
    """Service label of an archive, from the first marker its name contains (else NULL)."""
    archive = F.col(archive) if isinstance(archive, str) else archive
    expr = None
    for service, marker in markers:
        cond = archive.contains(marker)
        expr = F.when(cond, F.lit(service)) if expr is None else expr.when(cond, F.lit(service))
    return expr


def _names_any_year(name: Column, years: range) -> Column:
    cond = F.lit(False)
    for year in years:
        cond = cond | name.contains(str(year))
    return cond


def read_flag(
    member: Column | str,
    service: Column | str,
    years: tuple[int, int] = presets.DEFAULT_YEARS,
    earliest: int = presets.EARLIEST_NAMED_YEAR,
    suffix: str = ".csv",
    required_fragments: Mapping[str, str] | None = None,
) -> Column:
    """Whether a member is read: a ``suffix`` file (any case) carrying its service's
    required fragment, unless its name holds no year of the window and some year in
    ``[earliest, start)``. Undated members and members naming only later years are read.
    """
    member = F.col(member) if isinstance(member, str) else member
    service = F.col(service) if isinstance(service, str) else service
    fragments = {presets.MOBILE: "_colunas"} if required_fragments is None else required_fragments
    lower = F.lower(member)
    ok = lower.endswith(suffix.lower())
    for svc, fragment in fragments.items():
        ok = ok & (~(service == svc) | lower.contains(fragment.lower()))
    start, end = years
    in_window = _names_any_year(member, range(start, end + 1))
    before = _names_any_year(member, range(earliest, start))
    return F.coalesce(ok & ~(~in_window & before), F.lit(False))


def member_manifest(
    members: DataFrame,
    years: tuple[int, int] = presets.DEFAULT_YEARS,
    earliest: int = presets.EARLIEST_NAMED_YEAR,
) -> DataFrame:
    """One row per listed member with its service and whether the loads read it.

    ``members`` needs ``archive, member_idx, member``; extra columns are ignored.
    """
    return members.select(
        "archive",
        F.col("member_idx").cast("int").alias("member_idx"),
        "member",
        service_of("archive").alias("service"),
    ).withColumn("read", read_flag("member", "service", years, earliest))
