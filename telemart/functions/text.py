"""Text classification expressions: operator names, label casing and bucket routing."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from telemart import presets


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def canonical_operator(
    col: Column | str,
    rules: Sequence[tuple[str, str]] = presets.OPERATOR_RULES,
    default: str = presets.OTHER_OPERATOR,
) -> Column:
    """Map a raw company name to its operator by the first rule token found in it.

    The name is upper-cased (no Unicode normalisation, so a decomposed 'Ô' matches
    neither spelling); rules are substrings, so 'OPTIMUS' maps to TIM by design. NULL
    or no match gives ``default``.
    """
    upper = F.upper(_as_column(col))
    expr = None
    for token, operator in rules:
        cond = upper.contains(token)
        expr = F.when(cond, F.lit(operator)) if expr is None else expr.when(cond, F.lit(operator))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def strip_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs and no-break spaces included)."""
    return F.regexp_replace(_as_column(col), r"(?U)^\s+|\s+$", "")


def title_case(col: Column | str) -> Column:
    """Strip a label and capitalise every run of letters: 'WI-FI' -> 'Wi-Fi', 'xDSL' -> 'Xdsl'.

    Digits and punctuation break words ('4g' -> '4G'); NULL stays NULL.
    """
    col = _as_column(col)
    runs = F.regexp_extract_all(strip_whitespace(col), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(r.substr(F.lit(2), F.length(r)))),
        ).otherwise(r),
    )
    # Most labels are plain words, which need no taking apart.
    return F.when(col.rlike("^[A-Za-z]+(?: [A-Za-z]+)*+\\z"), F.initcap(col)).otherwise(F.array_join(cased, ""))


def contains_any(label: Column | str, tokens: Iterable[str]) -> Column:
    """True when the upper-cased label contains any of the tokens (NULL for a NULL label)."""
    upper = F.upper(_as_column(label))
    cond = None
    for token in tokens:
        c = upper.contains(token)
        cond = c if cond is None else (cond | c)
    return cond if cond is not None else F.lit(False)


def split_measure_null(
    label: Column | str,
    measure: Column | str,
    rules: Mapping[str, Sequence[str]],
) -> dict[str, Column]:
    """Route a count into every bucket whose tokens occur in the label; others get NULL."""
    measure = _as_column(measure)
    return {name: F.when(contains_any(label, tokens), measure) for name, tokens in rules.items()}


def split_measure_zero(
    label: Column | str,
    measure: Column | str,
    rules: Mapping[str, Sequence[str]],
) -> dict[str, Column]:
    """Route a count into every matching bucket; others (and a NULL label) get 0."""
    measure = _as_column(measure)
    return {
        name: F.when(F.coalesce(contains_any(label, tokens), F.lit(False)), measure).otherwise(
            F.lit(0).cast("long")
        )
        for name, tokens in rules.items()
    }


def membership_flag(col: Column | str, values: Iterable) -> Column:
    """True when the value is in the list, false otherwise (also for NULL)."""
    return F.coalesce(_as_column(col).isin(list(values)), F.lit(False))
