"""Loads into the warehouse: municipalities, mobile facts and broadband facts.

Every load follows the same shape:

1. Build the candidate rows lazily (parse, type, classify) and validate them: each row
   gets the list of rules it breaks.
2. Write the candidates once to the load's staging folder in the warehouse (mobile
   lines keep their months in an array, so the journal holds one row per line).
   This cuts the lineage (a lost executor recomputes from the staged files, not from
   the raw lines) and fixes the candidates before the plan reads its own target table.
3. From the staged rows: rejected rows go to the quarantine table; valid rows keep the
   first row per key (``row_number() = 1``, planned with a partial group limit before
   the shuffle), drop keys already stored (an anti join against the target, restricted
   to the window's month partitions) and are appended with fresh surrogate ids.
4. One audit row records inserted, skipped (key already taken) and rejected counts,
   gathered with ``observe`` during the writes, not with extra passes.

A load that fails logs an ``erro`` audit row and re-raises. Appends are whole-job
commits of Parquet files; rerunning a failed load stores nothing twice, because stored
keys are skipped (for broadband, pass ``null_safe=True`` so NULL key parts match too).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from telemart import presets
from telemart.functions.parsing import exact_sum, in_int32, month_start_date
from telemart.operators.joins import bounded_broadcast, exclude_existing_keys, foreign_key_check
from telemart.operators.partitioning import deal_out
from telemart.operators.rows import first_row_per_key, split_valid, validate_rows
from telemart.plans import warehouse as W
from telemart.plans.staging import (
    MEDIUM_BUCKETS,
    MOBILE_BUCKETS,
    broadband_staged_rows,
    explode_months,
    mobile_staged_lines,
    service_layouts,
)
from telemart.sources.feed import flatten_feed

MEMBER = ("archive", "member_idx")
MOBILE_ORDER = (*MEMBER, "line_no", "period_pos")
BROADBAND_ORDER = ("archive", "member_idx")
MONTHS_PER_TASK = 1_000_000  # of a mobile journal, unfolded
MAX_COLUMNS = 1 << 20  # of a line
BROADBAND_GRAIN = (
    "archive", "member_idx", "data_referencia", "ano", "mes", "operator", "cod_ibge",
    "tecnologia", "velocidade_contratada",
)
BROADBAND_MEASURES = ("acessos_total",) + MEDIUM_BUCKETS


@dataclass
class LoadOutcome:
    """What one load did; ``offered == inserted + skipped + rejected``."""

    table: str
    source: str
    run_id: str
    offered: int
    inserted: int
    skipped: int
    rejected: int
    status: str
    staging_path: str | None = None
    first_id: int | None = None
    last_id: int | None = None
    batch_id: int | None = None  # of the micro-batch, in a stream


def _new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def _status(rejected: int, problem: str | None = None) -> str:
    if problem:
        return W.STATUS_ERROR
    return W.STATUS_OK if rejected == 0 else W.STATUS_PARTIAL


def _write_observed(df: DataFrame, write, name: str, **metrics) -> dict | None:
    """Run ``write(observed_df)`` and return the named metrics gathered while writing.

    Returns None when Spark reports no metrics, which happens when adaptive execution
    proves the input empty and removes the observed node; callers then count what was
    written instead.
    """
    obs = Observation(name)
    observed = df.observe(obs, *[expr.alias(k) for k, expr in metrics.items()])
    write(observed)
    try:
        values = obs.get
    except Exception:
        return None
    if not values:
        return None
    return {k: (values.get(k) or 0) for k in metrics}


def _stage(wh: W.Warehouse, table: str, run_id: str, candidates: DataFrame) -> DataFrame:
    """Write the candidates once to the load's staging folder; return them read back."""
    path = wh.staging_path(table, run_id)
    candidates.write.mode("errorifexists").parquet(path)
    return wh.spark.read.parquet(path)


def _quarantine(wh: W.Warehouse, rejected: DataFrame, table: str, run_id: str) -> None:
    wh.append(
        rejected.withColumn("run_id", F.lit(run_id)).withColumn("rejeitado_em", F.current_timestamp()),
        table,
    )


def _append_with_ids(
    wh: W.Warehouse, rows: DataFrame, table: str, run_id: str, sort_by: Iterable[str] = ()
) -> tuple[int, int | None, int | None]:
    """Append rows with unique surrogate ids; return (rows written, first id, last id), ids NULL without rows.

    Ids are ``next_id + monotonically_increasing_id()``, assigned in the writing stage:
    unique, not dense. The range used is recorded in the id-sequence table.
    """
    start = wh.next_id(table)
    wh.reserve_ids(table, run_id)
    obs = Observation(f"append_{table}_{run_id}")
    metrics = {"inserted": F.count(F.lit(1)), "first_id": F.min("id"), "last_id": F.max("id")}
    wh.append(rows, table, tuple(sort_by), id_start=start,
              observe=lambda d: d.observe(obs, *[m.alias(k) for k, m in metrics.items()]))
    try:
        counts = obs.get or None
    except Exception:
        counts = None
    if not counts:
        row = wh.table(table).where(F.col("id") >= start).agg(*[m.alias(k) for k, m in metrics.items()]).first()
        counts = {k: row[k] for k in metrics}
    inserted = int(counts.get("inserted") or 0)
    first, last = (int(counts["first_id"]), int(counts["last_id"])) if inserted else (None, None)
    wh.record_ids(table, first, start - 1 if last is None else last, run_id)
    return inserted, first, last


@contextmanager
def _failure_logged(wh: W.Warehouse, table: str, run_id: str, source: str | None = None) -> Iterator[None]:
    """Leave an audit row with the whole message if the block fails, and let the error pass."""
    try:
        yield
    except Exception as exc:
        wh.log(table, source or "(unreadable)", W.STATUS_ERROR, 0, 0, 0, message=str(exc), run_id=run_id)
        raise


def _audited(wh: W.Warehouse, table: str, source: str, run_id: str, body, problem: str | None = None) -> LoadOutcome:
    with _failure_logged(wh, table, run_id, source):
        outcome = body()
    wh.log(table, source, outcome.status, outcome.inserted, outcome.skipped, outcome.rejected, message=problem, run_id=run_id)
    return outcome


def _window_months(years: tuple[int, int]):
    start, end = years
    return F.col("data_referencia").between(dt.date(start, 1, 1), dt.date(end, 12, 1))


def excess_members(staged: DataFrame) -> DataFrame:
    """Members of a journal with a line holding more fields than their header."""
    return staged.where(F.col("excess")).select("archive", "member_idx").distinct()


def without_failed_members(staged: DataFrame) -> DataFrame:
    """Journal rows of members that parsed cleanly (no excess-field marker), markers removed.

    The member set is bounded by the archive listings; it is broadcast after a size check.
    """
    return staged.where(~F.col("excess")).join(
        bounded_broadcast(excess_members(staged)), ["archive", "member_idx"], "left_anti"
    ).drop("excess")


def record_member_failures(
    wh: W.Warehouse, layouts: DataFrame, run_id: str, staged: DataFrame | None = None
) -> DataFrame:
    """Append the read members that give no rows (and why) to the failure table.

    Excess fields (found while parsing, in ``staged``) outrank the layout's reason.
    """
    keys = ["archive", "member_idx"]
    info = layouts.where(F.col("read")).select(*keys, "member", "service", "failure")
    if staged is not None:
        excess = excess_members(staged).withColumn("_excess", F.lit(True))
        info = info.join(F.broadcast(excess), keys, "left").withColumn(
            "failure", F.when(F.col("_excess"), F.lit("excess_fields")).otherwise(F.col("failure"))
        )
    failures = info.where(F.col("failure").isNotNull()).select(
        *keys, "member", "service", F.col("failure").alias("reason")
    )
    wh.append(
        failures.withColumn("run_id", F.lit(run_id)).withColumn("registrado_em", F.current_timestamp()),
        W.MEMBER_FAILURES,
    )
    return failures


def _first_archive(layouts: DataFrame) -> str:
    first = layouts.agg(F.min("archive")).first()[0]
    return first or "(no archive)"


# --------------------------------------------------------------------------- municipalities

def load_municipalities(
    spark: SparkSession,
    feed: DataFrame,
    wh: W.Warehouse,
    source: str = "localities",
    capitals: Iterable[int] = presets.CAPITAL_CODES,
    order_by: Sequence[str] = (),
    problem: str | None = None,
) -> LoadOutcome:
    """Load feed entries with a resolved state into ``dim_municipios``; new codes only.

    Rejected (quarantined with reasons): names over 100 characters, a state not among the
    seeded ones (exact, case-sensitive), a code outside 32-bit range. Repeats of a stored
    code are skipped. Among several valid entries of a code, the first by the feed's ``order_by`` columns
    is stored. A ``problem`` with the source makes the audit row an error that says so.
    """
    run_id = _new_run_id()

    def body() -> LoadOutcome:
        cands = flatten_feed(feed, capitals, keep=order_by).drop("path", "conflict")
        cands = foreign_key_check(cands, wh.table(W.DIM_ESTADOS), "sigla_uf", "uf_known", seed=True)
        checked = validate_rows(cands, {
            "nome_municipio_length": F.length("nome_municipio") > presets.MAX_MUNICIPALITY_NAME,
            "sigla_uf_unknown": ~F.col("uf_known"),
            "cod_ibge_range": ~in_int32("cod_ibge"),
        }).drop("uf_known")
        staged = _stage(wh, W.DIM_MUNICIPIOS, run_id, checked)
        row = staged.agg(F.count(F.lit(1)).alias("offered"), F.count_if(F.size("reasons") > 0).alias("rejected")).first()
        counts = {k: row[k] or 0 for k in ("offered", "rejected")}
        valid, rejected = split_valid(staged)
        _quarantine(wh, rejected, W.QUARANTINE_MUNICIPIOS, run_id)
        firsts = first_row_per_key(valid, ["cod_ibge"], [*order_by, "nome_municipio", "sigla_uf", "capital"])
        new = exclude_existing_keys(firsts, wh.table(W.DIM_MUNICIPIOS), ["cod_ibge"])
        before = wh.table(W.DIM_MUNICIPIOS).count()
        observed = _write_observed(
            new, lambda d: wh.append(d, W.DIM_MUNICIPIOS), f"dim_{run_id}", inserted=F.count(F.lit(1))
        )
        inserted = observed["inserted"] if observed else wh.table(W.DIM_MUNICIPIOS).count() - before
        offered, rej = int(counts["offered"]), int(counts["rejected"])
        return LoadOutcome(W.DIM_MUNICIPIOS, source, run_id, offered, int(inserted),
                           offered - rej - int(inserted), rej, _status(rej, problem), wh.staging_path(W.DIM_MUNICIPIOS, run_id))

    return _audited(wh, W.DIM_MUNICIPIOS, source, run_id, body, problem)


# --------------------------------------------------------------------------- mobile

def mobile_candidates(
    lines: DataFrame, wh: W.Warehouse, years: tuple[int, int], layouts: DataFrame
) -> DataFrame:
    """Staged mobile lines (months kept in an array) with operator id and a municipality
    check; ``mobile_journal_rows`` turns them into validated monthly rows. How many months a line has, and how many of
    them are rejected, stands beside them, so that counts needn't read the months."""
    staged = mobile_staged_lines(lines, years, layouts, keep_markers=True)
    ops = wh.table(W.DIM_OPERADORAS).select(F.col("nome_operadora").alias("operator"), "id_operadora")
    staged = staged.join(F.broadcast(ops), "operator", "left")  # fixed seed of 6 operators
    staged = foreign_key_check(staged, wh.table(W.DIM_MUNICIPIOS), "cod_ibge", "cod_known")
    return staged.withColumns({"n_months": F.size("months"), "n_rejected": _rejected_months()})


def _month_invalid(m) -> Column:
    return ~m["mes"].between(1, 12) | ~in_int32(m["acessos_total"])


def _out_of_range(counts: Iterable[str]) -> Column:
    """Whether any of the counts exceeds 32 bits; NULLs don't."""
    return reduce(or_, (F.coalesce(~in_int32(name), F.lit(False)) for name in counts))


def _rejected_months() -> Column:
    """How many months of a staged line are rejected."""
    whole_line = ~F.col("cod_known") | _out_of_range(f"_own_{name}" for name in MOBILE_BUCKETS)
    return F.when(whole_line, F.size("months")).otherwise(F.size(F.filter("months", _month_invalid)))


def _mobile_stage_metrics() -> dict:
    """Candidate (month) and rejected counts, aggregated over staged lines."""
    return {"offered": F.sum("n_months"), "rejected": F.sum("n_rejected")}


def mobile_journal_rows(staged_lines: DataFrame, months: int = 0) -> DataFrame:
    """Monthly rows of a mobile load's journal with month date and validation reasons.

    Given the number of ``months`` it holds, a large journal is dealt out by municipality first: tasks stay
    small, and most repeats of a key meet before the next shuffle. A municipality is spread over several tasks,
    since one may have a tenth of all lines.
    """
    share = F.pmod(F.xxhash64("archive", "member_idx", "line_no"), F.lit(64))
    rows = explode_months(deal_out(staged_lines, months, MONTHS_PER_TASK, "cod_ibge", share)).withColumn("data_referencia", month_start_date("ano", "mes"))
    return validate_rows(rows, {
        "mes_range": ~F.col("mes").between(1, 12),
        "cod_ibge_unknown": ~F.col("cod_known"),
        "acessos_range": _out_of_range(("acessos_total", *MOBILE_BUCKETS)),
    }).drop("cod_known", "n_months", "n_rejected")


def first_mobile_rows(staged_lines: DataFrame, months: int, owner: str = "id_operadora") -> DataFrame:
    """The first valid monthly row of each month, ``owner`` and municipality in a mobile load's journal of so many ``months``.

    Most lines repeat the months of an earlier line. One with the same valid months as an earlier line of its owner
    and municipality is first in none of them, so it is dropped before months are unfolded. In a large journal that is
    done within each member first: then even the largest municipality has few lines left, and its rows can share a task.
    """
    valid = F.filter("months", lambda m: ~_month_invalid(m))
    lines = staged_lines.where("n_rejected < n_months").withColumn("_valid", F.transform(valid, lambda m: m["ano"] * 12 + m["mes"]))
    series = [owner, "cod_ibge", "_valid"]
    if months > MONTHS_PER_TASK:
        dealt = deal_out(lines, months, MONTHS_PER_TASK, owner, "cod_ibge", *MEMBER)
        lines = first_row_per_key(dealt, [*series, *MEMBER], MOBILE_ORDER[:3], null_safe=True)
        lines = deal_out(lines, months, MONTHS_PER_TASK, owner, "cod_ibge")
    leading = first_row_per_key(lines, series, MOBILE_ORDER[:3], null_safe=True).drop("_valid")
    rows, _ = split_valid(mobile_journal_rows(leading))
    # Valid mobile keys have no NULL part (month validated, operator always mapped, code required), so the
    # single NULL-equal path applies.
    return first_row_per_key(rows, ["data_referencia", owner, "cod_ibge"], MOBILE_ORDER, null_safe=True)


def journal_lines(wh: W.Warehouse, outcome: LoadOutcome) -> DataFrame:
    """One load's candidates as its staging folder holds them: broadband rows, or mobile lines with their months folded."""
    return without_failed_members(wh.spark.read.parquet(outcome.staging_path))


def read_journal(wh: W.Warehouse, outcome: LoadOutcome) -> DataFrame:
    """The validated candidate rows of one load."""
    staged = journal_lines(wh, outcome)
    return mobile_journal_rows(staged, outcome.offered) if outcome.table == W.FATO_MOVEL else staged


def offered_rows(wh: W.Warehouse, outcome: LoadOutcome, null_safe: bool = False) -> DataFrame:
    """What a load would have stored in an empty fact table: the first valid row of each key of its journal.

    With ``null_safe``, NULL is a value of a key like any other.
    """
    staged = journal_lines(wh, outcome)
    if outcome.table == W.FATO_MOVEL:
        return first_mobile_rows(staged, outcome.offered)
    valid, _ = split_valid(staged)
    return first_row_per_key(valid, list(W.FACT_KEYS[outcome.table]), list(BROADBAND_ORDER), null_safe=null_safe)


def _sum_per_key(staged_lines: DataFrame, months: int, keys: list[str]) -> DataFrame:
    """Sums per key of the valid monthly rows in a mobile load's journal of so many ``months`` (bucket sums stay NULL
    when all NULL). ``reasons`` names what is wrong with the sums, if anything. The source member is that of the key's first row.

    Each member's rows are summed where its lines were dealt to, so that only one row per key and member moves on.
    Valid counts fit 32 bits, so their sums fit a long.
    """
    measures = ("acessos_total",) + MOBILE_BUCKETS
    sums = [F.sum(m).alias(m) for m in measures]
    lines = deal_out(staged_lines, months, MONTHS_PER_TASK, "id_operadora", "cod_ibge", *MEMBER)
    valid, _ = split_valid(mobile_journal_rows(lines))
    # Line and column as one number, which is aggregated without sorting the rows.
    place = F.col("line_no").cast("long") * MAX_COLUMNS + F.col("period_pos")
    members = valid.groupBy(*keys, *MEMBER, "member").agg(*sums, F.min(place).alias("place"))
    first = F.min_by(F.struct("member", *MEMBER, "place"), F.struct(*MEMBER, "place"))
    totals = deal_out(members, months, MONTHS_PER_TASK, *keys).groupBy(*keys).agg(*sums, first.alias("first")).select(
        *keys, F.year("data_referencia").alias("ano"), F.month("data_referencia").alias("mes"), *measures, "first.*"
    ).withColumns({
        "line_no": F.expr(f"place div {MAX_COLUMNS}"), "period_pos": (F.col("place") % MAX_COLUMNS).cast("int"),
    }).drop("place")
    return validate_rows(totals, {"acessos_range": _out_of_range(measures)})


def load_mobile(
    spark: SparkSession,
    lines: DataFrame,
    wh: W.Warehouse,
    years: tuple[int, int] = presets.DEFAULT_YEARS,
    on_duplicate: str = "first",
    source: str | None = None,
    problem: str | None = None,
) -> LoadOutcome:
    """Load mobile members into ``fato_movel``, one row per (month, operator, municipality).

    ``on_duplicate='first'`` stores the first valid row of a key in staged order
    (archive, member, line, month column) and skips the rest; ``'sum'`` stores the sums
    of all valid rows of a key (a key whose sums leave 32-bit range is rejected whole).
    Keys already stored are skipped in both modes. ``source`` names the load in the audit table, by
    default the first archive; a ``problem`` with the source makes the audit row an error that says so.
    """
    if on_duplicate not in ("first", "sum"):
        raise ValueError("on_duplicate must be 'first' or 'sum'")
    run_id = _new_run_id()
    keys = list(W.FACT_KEYS[W.FATO_MOVEL])
    with _failure_logged(wh, W.FATO_MOVEL, run_id):
        layouts = service_layouts(lines, presets.MOBILE, years, with_stats=False)
        source = source or _first_archive(layouts)

    def body() -> LoadOutcome:
        staged = _stage(wh, W.FATO_MOVEL, run_id, mobile_candidates(lines, wh, years, layouts))
        record_member_failures(wh, layouts, run_id, staged)
        journal = without_failed_members(staged)
        row = journal.agg(*[m.alias(k) for k, m in _mobile_stage_metrics().items()]).first()
        counts = {k: row[k] or 0 for k in ("offered", "rejected")}
        _, rejected = split_valid(mobile_journal_rows(journal.where("n_rejected > 0")))
        _quarantine(wh, rejected, W.QUARANTINE_MOVEL, run_id)
        offered, rejected_n = int(counts["offered"]), int(counts["rejected"])
        if on_duplicate == "first":
            firsts = first_mobile_rows(journal, offered)
        else:
            sums = _stage(wh, W.FATO_MOVEL, f"{run_id}-sums", _sum_per_key(journal, offered, keys))
            firsts, bad_sums = split_valid(sums)
            row = sums.agg(F.count("*").alias("keys"), F.count_if(F.size("reasons") > 0).alias("bad")).first()
            offered, rejected_n = rejected_n + row["keys"], rejected_n + row["bad"]
            _quarantine(wh, bad_sums.withColumn("acessos_total", F.expr("try_cast(acessos_total as bigint)")),
                        W.QUARANTINE_MOVEL, run_id)
        target = wh.table(W.FATO_MOVEL).where(_window_months(years))
        new = exclude_existing_keys(firsts, target, keys)
        facts = new.withColumns({
            "inserido_em": F.current_timestamp(), "fonte_arquivo": F.col("member"),
        })
        inserted, first_id, last_id = _append_with_ids(
            wh, facts, W.FATO_MOVEL, run_id, sort_by=["cod_ibge"]
        )
        skipped = offered - rejected_n - inserted
        return LoadOutcome(W.FATO_MOVEL, source, run_id, offered, inserted, skipped, rejected_n,
                           _status(rejected_n, problem), wh.staging_path(W.FATO_MOVEL, run_id), first_id, last_id)

    return _audited(wh, W.FATO_MOVEL, source, run_id, body, problem)


# --------------------------------------------------------------------------- broadband

def broadband_grain_rows(
    lines: DataFrame, years: tuple[int, int], layouts: DataFrame, markers: bool = False
) -> DataFrame:
    """Per-member sums of staged broadband rows at the fact grain (NULLs group together).

    ``rows`` counts the staged rows of each grain row. Partial aggregation runs before
    the shuffle, so many lines of one hot municipality collapse map-side.
    """
    staged = broadband_staged_rows(lines, years, layouts, keep_markers=markers).withColumn(
        "data_referencia", month_start_date("ano", "mes")
    )
    grain = [*BROADBAND_GRAIN, "excess"] if markers else list(BROADBAND_GRAIN)
    return staged.groupBy(*grain).agg(
        *[exact_sum(m).alias(m) for m in BROADBAND_MEASURES], F.count(F.lit(1)).alias("rows")
    )


def broadband_candidates(
    lines: DataFrame, wh: W.Warehouse, years: tuple[int, int], layouts: DataFrame
) -> DataFrame:
    """Grain rows with operator id and validation reasons."""
    grains = broadband_grain_rows(lines, years, layouts, markers=True)
    ops = wh.table(W.DIM_OPERADORAS).select(F.col("nome_operadora").alias("operator"), "id_operadora")
    return checked_grains(grains.join(F.broadcast(ops), "operator", "left"), wh)  # fixed seed of 6 operators


def checked_grains(grains: DataFrame, wh: W.Warehouse) -> DataFrame:
    """Broadband sums with the rules that each breaks in ``reasons``."""
    grains = foreign_key_check(grains, wh.table(W.DIM_MUNICIPIOS), "cod_ibge", "cod_known")
    return validate_rows(grains, {
        "mes_range": ~F.col("mes").between(1, 12),
        "cod_ibge_unknown": ~F.col("cod_known"),
        "velocidade_length": F.length("velocidade_contratada") > presets.MAX_SPEED_LABEL,
        "tecnologia_length": F.length("tecnologia") > presets.MAX_TECHNOLOGY_LABEL,
        "acessos_range": _out_of_range(BROADBAND_MEASURES),
    }).drop("cod_known")


def load_broadband(
    spark: SparkSession,
    lines: DataFrame,
    wh: W.Warehouse,
    years: tuple[int, int] = presets.DEFAULT_YEARS,
    null_safe: bool = False,
    source: str | None = None,
    problem: str | None = None,
) -> LoadOutcome:
    """Load broadband members into ``fato_banda_larga``.

    Rows are summed per member to the fact grain; across members (in archive, member
    order) a key already stored by an earlier member or load is skipped. With
    ``null_safe=False`` a key with a NULL speed or technology never conflicts, so such
    rows are stored again by every member and rerun; ``null_safe=True`` stores each key
    once. ``source`` and ``problem`` as in ``load_mobile``.
    """
    run_id = _new_run_id()
    keys = list(W.FACT_KEYS[W.FATO_BANDA_LARGA])
    with _failure_logged(wh, W.FATO_BANDA_LARGA, run_id):
        layouts = service_layouts(lines, presets.BROADBAND, years, with_stats=False)
        source = source or _first_archive(layouts)

    def body() -> LoadOutcome:
        staged = _stage(wh, W.FATO_BANDA_LARGA, run_id, broadband_candidates(lines, wh, years, layouts))
        record_member_failures(wh, layouts, run_id, staged)
        journal = without_failed_members(staged)
        row = journal.agg(F.count(F.lit(1)).alias("offered"), F.count_if(F.size("reasons") > 0).alias("rejected")).first()
        counts = {k: row[k] or 0 for k in ("offered", "rejected")}
        valid, rejected = split_valid(journal)
        _quarantine(wh, rejected, W.QUARANTINE_BANDA_LARGA, run_id)
        firsts = first_row_per_key(valid, keys, list(BROADBAND_ORDER), null_safe=null_safe)
        target = wh.table(W.FATO_BANDA_LARGA).where(_window_months(years))
        new = exclude_existing_keys(firsts, target, keys, null_safe=null_safe)
        facts = new.withColumns({"inserido_em": F.current_timestamp(), "fonte_arquivo": F.col("archive")})
        inserted, first_id, last_id = _append_with_ids(
            wh, facts, W.FATO_BANDA_LARGA, run_id, sort_by=["cod_ibge"]
        )
        offered, rej = int(counts["offered"]), int(counts["rejected"])
        return LoadOutcome(W.FATO_BANDA_LARGA, source, run_id, offered, inserted, offered - rej - inserted,
                           rej, _status(rej, problem), wh.staging_path(W.FATO_BANDA_LARGA, run_id), first_id, last_id)

    return _audited(wh, W.FATO_BANDA_LARGA, source, run_id, body, problem)
