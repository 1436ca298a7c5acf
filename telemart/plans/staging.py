"""Staged rows: read members of a line table turned into typed rows, before validation.

Mobile members are wide (one ``YYYY-MM`` column per month) or long (``ano, mes,
acessos``); broadband members are long. Each member's layout says where every
canonical column sits, so one plan reads every header variant. Wide members are
unpivoted with ``explode`` over the member's in-window month columns only (out-of-window
columns are dropped in the layout, before any row is multiplied).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemart import presets
from telemart.functions.parsing import exact_int, lenient_int, split_period
from telemart.functions.text import canonical_operator, contains_any, split_measure_zero, title_case
from telemart.operators.joins import bounded_broadcast
from telemart.operators.partitioning import spread_if_narrow
from telemart.operators.rows import computed_once
from telemart.session import materialize as materialize_df
from telemart.sources.lines import member_layouts, parsed_lines, pick
from telemart.sources.manifest import read_flag

LINE_KEY = ("archive", "member_idx", "line_no")

MOBILE_BUCKETS = tuple(presets.BILLING_RULES) + tuple(presets.GENERATION_RULES)
MEDIUM_BUCKETS = tuple(presets.MEDIUM_RULES)
# A mobile member may also have a column of its own for a bucket, named like it.
MOBILE_COLUMNS = presets.MOBILE_ALIASES | {name: (name,) for name in MOBILE_BUCKETS}

ALIASES = {presets.MOBILE: MOBILE_COLUMNS, presets.BROADBAND: presets.BROADBAND_ALIASES}

MOBILE_STAGED_COLUMNS = (
    "archive", "member_idx", "line_no", "period_pos", "ano", "mes", "cod_ibge", "operator",
    "acessos_total", "acessos_prepago", "acessos_pospago", "acessos_2g", "acessos_3g",
    "acessos_4g", "acessos_5g", "member",
)
BROADBAND_STAGED_COLUMNS = (
    "archive", "member_idx", "line_no", "ano", "mes", "cod_ibge", "operator", "tecnologia",
    "velocidade_contratada", "acessos_total", "acessos_fibra", "acessos_cabo", "acessos_xdsl",
    "acessos_radio", "acessos_satelite",
)


def service_layouts(
    lines: DataFrame,
    service: str,
    years: tuple[int, int] = presets.DEFAULT_YEARS,
    materialize: bool = True,
    with_stats: bool = True,
) -> DataFrame:
    """Layouts of every '.csv' member of a service's line table, with ``service`` and
    ``read`` (member_manifest rule) added.

    The result is one row per member; with ``materialize`` it is checkpointed to the
    shared checkpoint folder (written once), so later size checks and broadcasts do not
    scan the lines again.
    """
    source = spread_if_narrow(lines, *LINE_KEY) if with_stats else lines
    layouts = member_layouts(source, ALIASES[service], periods=service == presets.MOBILE, with_stats=with_stats)
    layouts = layouts.withColumn("service", F.lit(service)).withColumn(
        "read", read_flag("member", "service", years)
    )
    if materialize:
        layouts = materialize_df(layouts, "layouts")
    return layouts


def _parsable(layouts: DataFrame) -> DataFrame:
    """Read members whose lines can be parsed: no failure, or only a missing code column
    (their lines are still scanned for excess fields, which outranks that reason)."""
    return layouts.where(F.col("read") & F.coalesce(F.col("failure") == "no_code_column", F.col("failure").isNull()))


def _pick(name: str, aliases: dict) -> Column:
    return pick(F.col("fields"), F.col(f"pos_{name}"), len(aliases[name]))


def mobile_staged_lines(
    lines: DataFrame,
    years: tuple[int, int] = presets.DEFAULT_YEARS,
    layouts: DataFrame | None = None,
    keep_markers: bool = False,
) -> DataFrame:
    """Typed mobile lines: one row per data line with its line-level values and the array
    ``months`` of its in-window month cells ``struct(period_pos, ano, mes, acessos_total)``.

    Keeping the months in an array (one row per line, not per month) makes the load's
    journal several times smaller than the exploded rows; ``explode_months`` turns it into
    ``mobile_staged_rows``. Lines without a code, or without any in-window month, are
    dropped. Year is lenient (NULL -> window start), month and code exact, count lenient
    (NULL -> 0). ``_acessos_*`` says whether the line's label names a bucket; ``_own_acessos_*`` holds the bucket's own cell where
    it doesn't. With ``keep_markers`` a line with more fields than its header is kept
    (``excess`` true) whatever it holds, so a load can drop its whole member without a
    separate pass over the lines.
    """
    start, end = years
    aliases = MOBILE_COLUMNS
    layouts = layouts if layouts is not None else service_layouts(lines, presets.MOBILE, years)
    slot_type = "array<struct<idx:int,ano:int,mes:bigint>>"
    in_window = F.filter(
        F.transform("periods", lambda s: F.struct(
            s["idx"].alias("idx"),
            split_period(s["label"])[0].alias("ano"),
            split_period(s["label"])[1].alias("mes"),
        )),
        lambda s: s["ano"].between(start, end) & s["mes"].isNotNull(),
    )
    usable = _parsable(layouts).select(
        "archive", "member_idx", "member", "n_header",
        *[f"pos_{c}" for c in aliases], *[f"has_{c}" for c in aliases],
        (F.size("periods") > 0).alias("is_wide"),
        in_window.cast(slot_type).alias("slots"),
    )
    rows = parsed_lines(spread_if_narrow(lines, *LINE_KEY), bounded_broadcast(usable))
    wide = F.col("is_wide")
    cells = F.when(wide, F.transform("slots", lambda s: F.struct(
        (s["idx"] + 1).alias("period_pos"), s["ano"].cast("long").alias("ano"), s["mes"].alias("mes"),
        lenient_int(F.get(F.col("fields"), s["idx"]), 0).alias("acessos_total"),
    ))).otherwise(F.filter(F.array(F.struct(
        F.lit(0).alias("period_pos"),
        F.coalesce(lenient_int(_pick("ano", aliases)), F.lit(start).cast("long")).alias("ano"),
        F.when(F.col("has_mes"), exact_int(_pick("mes", aliases))).otherwise(F.lit(1).cast("long")).alias("mes"),
        lenient_int(F.when(F.col("has_acessos"), _pick("acessos", aliases)), 0).alias("acessos_total"),
    )), lambda c: c["ano"].between(start, end) & c["mes"].isNotNull()))
    geracao, cobranca = _pick("geracao", aliases), _pick("cobranca", aliases)
    flags = {
        f"_{name}": F.coalesce(contains_any(label, tokens), F.lit(False))
        for label, rules in ((cobranca, presets.BILLING_RULES), (geracao, presets.GENERATION_RULES))
        for name, tokens in rules.items()
    }
    own = {  # counts from bucket columns, where no label says which bucket a row belongs to
        f"_own{name}": F.when(~flag & F.col(f"has_{name.removeprefix('_')}"), lenient_int(_pick(name.removeprefix("_"), aliases)))
        for name, flag in flags.items()
    }
    per_line = computed_once(
        rows,
        cod_ibge=exact_int(_pick("cod_ibge", aliases)), empresa=_pick("empresa", aliases), geracao=geracao, cobranca=cobranca,
        **flags, **own, months=cells.cast(MONTHS_TYPE),
    ).select(
        "archive", "member_idx", "line_no", "member", "cod_ibge", "empresa", "geracao", "cobranca", *flags, *own, "months", "excess",
    )
    keep = F.col("cod_ibge").isNotNull() & (F.size("months") > 0) & ~F.col("excess")
    per_line = per_line.where(keep | F.col("excess") if keep_markers else keep)
    per_line = per_line.withColumn("operator", canonical_operator("empresa"))
    return per_line if keep_markers else per_line.drop("excess")


MONTHS_TYPE = "array<struct<period_pos:int,ano:int,mes:bigint,acessos_total:bigint>>"


def explode_months(staged_lines: DataFrame) -> DataFrame:
    """One row per line and month of ``mobile_staged_lines`` output, with buckets filled:
    a bucket gets the count when its generation / billing label matched, else the member's own
    cell for that bucket, else NULL. Other columns of the input are kept."""
    month = F.col("_month")
    rest = [c for c in staged_lines.columns if c != "months" and not c.startswith(("_acessos_", "_own_"))]
    exploded = staged_lines.withColumn("_month", F.explode("months")).select(
        *rest,
        month["period_pos"].alias("period_pos"), month["ano"].alias("ano"), month["mes"].alias("mes"),
        month["acessos_total"].alias("acessos_total"),
        *[F.when(F.col(f"_{name}"), month["acessos_total"]).otherwise(F.col(f"_own_{name}")).cast("long").alias(name) for name in MOBILE_BUCKETS],
    )
    return exploded


def mobile_staged_rows(
    lines: DataFrame,
    years: tuple[int, int] = presets.DEFAULT_YEARS,
    layouts: DataFrame | None = None,
    keep_raw: bool = False,
) -> DataFrame:
    """Typed monthly mobile rows of the read, well-formed members that have a code column.

    Rows outside the window or without code or month are dropped. Buckets get the count
    when the generation / billing label matches, else the member's own cell for them, else NULL. With ``keep_raw`` the raw
    company, generation and billing cells are kept as well.
    """
    typed = explode_months(mobile_staged_lines(lines, years, layouts))
    cols = list(MOBILE_STAGED_COLUMNS) + (["empresa", "geracao", "cobranca"] if keep_raw else [])
    return typed.select(*cols)


def broadband_staged_rows(
    lines: DataFrame,
    years: tuple[int, int] = presets.DEFAULT_YEARS,
    layouts: DataFrame | None = None,
    keep_raw: bool = False,
    keep_markers: bool = False,
) -> DataFrame:
    """Typed broadband rows of the read, well-formed members that have a code column.

    Rows whose lenient year is NULL or outside the window are dropped; month and code are
    exact and required; count lenient (NULL -> 0). The technology label is the first
    non-NULL of its aliases, title-cased; the five medium buckets get the count when
    their pattern matches, else 0; a member with no technology column gets NULL
    technology and buckets. With ``keep_raw`` the raw company and label are kept; with
    ``keep_markers`` lines with more fields than their header are kept (``excess``).
    """
    start, end = years
    aliases = presets.BROADBAND_ALIASES
    layouts = layouts if layouts is not None else service_layouts(lines, presets.BROADBAND, years)
    usable = _parsable(layouts).select(
        "archive", "member_idx", "member", "n_header",
        *[f"pos_{c}" for c in aliases], *[f"has_{c}" for c in aliases],
    )
    rows = parsed_lines(spread_if_narrow(lines, *LINE_KEY), bounded_broadcast(usable))
    ano = F.when(F.col("has_ano"), lenient_int(_pick("ano", aliases))).otherwise(F.lit(start).cast("long"))
    mes = F.when(F.col("has_mes"), exact_int(_pick("mes", aliases))).otherwise(F.lit(1).cast("long"))
    typed = computed_once(
        rows,
        ano_long=ano, mes=mes, cod_ibge=exact_int(_pick("cod_ibge", aliases)), empresa=_pick("empresa", aliases),
        tecnologia_raw=_pick("tecnologia", aliases), velocidade_contratada=_pick("velocidade", aliases),
        acessos_total=lenient_int(F.when(F.col("has_acessos"), _pick("acessos", aliases)), 0),
    ).select(
        "archive", "member_idx", "line_no", "ano_long", "mes", "cod_ibge", "empresa", "tecnologia_raw", "has_tecnologia",
        "velocidade_contratada", "acessos_total", "member", "excess",
    )
    keep = (
        F.col("ano_long").between(start, end) & F.col("mes").isNotNull() & F.col("cod_ibge").isNotNull()
        & ~F.col("excess")
    )
    typed = typed.where(F.coalesce(keep, F.lit(False)) | F.col("excess") if keep_markers else keep)
    typed = typed.withColumn("ano", F.col("ano_long").try_cast("int"))
    has_tech = F.col("has_tecnologia")
    buckets = split_measure_zero("tecnologia_raw", "acessos_total", presets.MEDIUM_RULES)
    typed = typed.withColumns({
        "operator": canonical_operator("empresa"),
        "tecnologia": F.when(has_tech, title_case("tecnologia_raw")),
        **{k: F.when(has_tech, v).cast("long") for k, v in buckets.items()},
    })
    cols = list(BROADBAND_STAGED_COLUMNS) + (["empresa", "tecnologia_raw", "member"] if keep_raw else [])
    return typed.select(*cols, *(["excess"] if keep_markers else []))
