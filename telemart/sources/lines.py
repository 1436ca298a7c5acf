"""Delimited text parsing over a table of lines (one row per line of each archive member).

A landed line table has ``archive, member_idx, member, line_no, line``; line 0 of each
member is its header. Members carry their own headers (column order, case, accents and
aliases vary), so parsing is data-driven:

* ``member_layouts`` builds one small row per member: the normalised header, the position
  of every canonical column, the month columns, and the member's failure reason. It
  comes from a header scan (``line_no = 0``, pruned by Parquet statistics) and a
  per-member field-count aggregate (partial aggregation, tiny output).
* The data lines are then joined to their layout (a broadcast of one row per member)
  and every cell is picked by position with ``get(fields, pos)``. All headers run in one
  plan; nothing loops over members on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemart import presets
from telemart.functions.parsing import is_period_label
from telemart.functions.text import strip_whitespace
from telemart.operators.rows import computed_once

# One field of a ';'-separated line: either wholly inside double quotes (doubled quotes
# allowed, separator allowed) and followed by a separator or the end, or plain text.
_FIELD_PATTERN = r'(?<=^|{sep})("(?:[^"]|"")*"(?={sep}|$)|[^{sep}]*)'

BOM = "\ufeff"


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def split_fields(line: Column | str, sep: str = ";") -> Column:
    """Split a line into raw field strings, honouring double-quoted fields.

    Lines without a quote take the fast ``split`` path; quoted lines use a regular
    expression and are unquoted. Values are not trimmed.
    """
    line = _as_column(line)
    pattern = _FIELD_PATTERN.format(sep=sep)
    escaped = "\\" + sep if sep in ".^$|?*+()[]{}\\" else sep
    quoted = F.transform(F.regexp_extract_all(line, F.lit(pattern), 1), _unquote)
    return F.when(F.instr(line, '"') > 0, quoted).otherwise(F.split(line, escaped, -1))


def null_tokens(fields: Column, tokens: Sequence[str] = presets.NULL_TOKENS) -> Column:
    """Replace NA tokens (empty, 'NA', 'null', '#N/A', ...) in an array of cells by NULL."""
    tokens = list(tokens)
    return F.transform(fields, lambda v: F.when(~v.isin(tokens), v))


def normalize_header_name(name: Column) -> Column:
    """Strip, lower-case and turn each space into '_'; accents stay."""
    return F.regexp_replace(F.lower(strip_whitespace(name)), " ", "_")


def without_carriage_return(line: Column | str) -> Column:
    """The line without the carriage return that members with CR LF line ends leave on it."""
    line = _as_column(line)
    return F.when(F.instr(line, "\r") > 0, F.regexp_replace(line, "\r$", "")).otherwise(line)


def header_names(line: Column | str, sep: str = ";") -> Column:
    """Normalised column names of a header line (a leading byte-order mark is dropped)."""
    line = F.regexp_replace(_as_column(line), "^" + BOM, "")
    return F.transform(split_fields(without_carriage_return(line), sep), normalize_header_name)


def _positions(header: Column, aliases: Sequence[str]) -> Column:
    return F.array(*[(F.array_position(header, a) - 1).cast("int") for a in aliases])


def pick(fields: Column, positions: Column, n_aliases: int) -> Column:
    """First non-NULL cell among the alias positions of one canonical column."""
    cells = [F.get(fields, F.get(positions, i)) for i in range(n_aliases)]
    return cells[0] if n_aliases == 1 else F.coalesce(*cells)


def canonical_name(name: Column, aliases: Mapping[str, Sequence[str]], period: bool) -> Column:
    """Canonical column a normalised header name maps to under an alias preset, or NULL."""
    expr = None
    for canonical, names in aliases.items():
        cond = name.isin(list(names))
        value = F.lit(canonical)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if period:
        expr = expr.when(is_period_label(name), F.lit(presets.PERIOD))
    return expr


def member_layouts(
    lines: DataFrame,
    aliases: Mapping[str, Sequence[str]],
    periods: bool,
    sep: str = ";",
    suffix: str = ".csv",
    with_stats: bool = True,
) -> DataFrame:
    """One row per ``suffix`` member of a line table, describing how to read it.

    Columns: ``archive, member_idx, member, header, n_header, data_lines, max_fields,
    decode_errors``,
    ``pos_<canonical>`` (array of 0-based positions, one per alias, -1 when absent),
    ``has_<canonical>``, ``periods`` (array of ``struct(idx, label)`` month columns,
    empty unless ``periods``) and ``failure`` ('decode_error' when extraction marked the
    member undecodable, 'excess_fields' when a line has more fields than the header,
    'no_code_column', or NULL).

    With ``with_stats=False`` the per-member aggregate over all data lines is skipped:
    ``data_lines`` and ``max_fields`` are NULL and excess fields are not detected here
    (the loads detect them while parsing instead); decode markers are still found by a
    scan of ``line_no < 0``, which Parquet statistics prune.
    """
    csv = F.lower(F.col("member")).endswith(suffix.lower())
    headers = (
        lines.where((F.col("line_no") == 0) & csv)
        .select("archive", F.col("member_idx").cast("int").alias("member_idx"), "member",
                header_names("line", sep).alias("header"))
    )
    # Members whose header could not be decoded appear only through their marker row.
    unreadable = (
        lines.where((F.col("line_no") < 0) & csv)
        .select("archive", F.col("member_idx").cast("int").alias("member_idx"), "member",
                F.array().cast("array<string>").alias("header"))
        .join(headers.select("archive", "member_idx"), ["archive", "member_idx"], "left_anti")
        .dropDuplicates(["archive", "member_idx"])
    )
    headers = headers.unionByName(unreadable)
    data = F.col("line_no") >= 1
    if with_stats:
        stats = (
            lines.where((F.col("line_no") != 0) & csv)
            .groupBy(F.col("archive"), F.col("member_idx").cast("int").alias("member_idx"))
            .agg(F.count_if(data).alias("data_lines"),
                 F.max(F.when(data, F.size(split_fields("line", sep)))).alias("max_fields"),
                 F.count_if(F.col("line_no") < 0).alias("decode_errors"))
        )
    else:
        stats = (
            lines.where((F.col("line_no") < 0) & csv)
            .groupBy(F.col("archive"), F.col("member_idx").cast("int").alias("member_idx"))
            .agg(F.lit(None).cast("long").alias("data_lines"), F.lit(None).cast("int").alias("max_fields"),
                 F.count(F.lit(1)).alias("decode_errors"))
        )
    layout = headers.join(stats, ["archive", "member_idx"], "left").withColumns({
        "n_header": F.size("header"),
        "data_lines": F.coalesce(F.col("data_lines"), F.lit(0).cast("long")),
    })
    cols = {}
    for canonical, names in aliases.items():
        cols[f"pos_{canonical}"] = _positions(F.col("header"), names)
    layout = layout.withColumns(cols)
    cols = {f"has_{c}": F.exists(f"pos_{c}", lambda p: p >= 0) for c in aliases}
    if periods:
        idx = F.sequence(F.lit(0), F.col("n_header") - 1)
        cols["periods"] = F.filter(
            F.transform(idx, lambda i: F.struct(i.alias("idx"), F.get(F.col("header"), i).alias("label"))),
            lambda s: is_period_label(s["label"]),
        )
    else:
        cols["periods"] = F.array().cast("array<struct<idx:int,label:string>>")
    layout = layout.withColumns(cols)
    failure = (
        F.when(F.coalesce(F.col("decode_errors"), F.lit(0)) > 0, F.lit("decode_error"))
        .when(F.col("max_fields") > F.col("n_header"), F.lit("excess_fields"))
        .when(~F.col("has_cod_ibge"), F.lit("no_code_column"))
    )
    return layout.withColumn("failure", failure)


def parsed_lines(lines: DataFrame, layouts: DataFrame, sep: str = ";", verbatim: bool = False) -> DataFrame:
    """Data lines of the members in ``layouts`` with their cells split and NA tokens nulled.

    ``layouts`` must be small (one row per member); callers broadcast it after checking
    its size. Adds ``fields`` (array<string>) and every layout column. A carriage return at the end of
    a line belongs to the line end, unless ``verbatim``.
    """
    data = lines.where(F.col("line_no") >= 1).select(
        "archive", F.col("member_idx").cast("int").alias("member_idx"), "line_no", "line"
    )
    cells = null_tokens(split_fields("line" if verbatim else without_carriage_return("line"), sep))
    joined = computed_once(data.join(layouts, ["archive", "member_idx"], "inner"), fields=cells)
    if "n_header" in layouts.columns:
        joined = joined.withColumn("excess", F.size("fields") > F.col("n_header"))
    return joined


def member_cells(lines: DataFrame, layouts: DataFrame, sep: str = ";", verbatim: bool = False) -> DataFrame:
    """Long form of the parsed members: one row per data line and header position.

    Members whose lines exceed their header give no rows. Positions a short line lacks
    give NULL values. ``verbatim`` as in ``parsed_lines``.
    """
    ok = layouts.where(~F.coalesce(F.col("failure").isin("excess_fields", "decode_error"), F.lit(False)))
    parsed = parsed_lines(lines, ok.select("archive", "member_idx", "member", "header"), sep, verbatim)
    # Pairs are exploded, so a row carries its own cell and not the whole line's.
    cells = F.transform("header", lambda name, i: F.struct(name.alias("column_name"), F.get(F.col("fields"), i).alias("value")))
    return parsed.select("archive", "member_idx", "member", "line_no", F.posexplode(cells).alias("pos0", "cell")).select(
        "archive", "member_idx", "member", "line_no", (F.col("pos0") + 1).cast("int").alias("position"), "cell.column_name", "cell.value"
    )
