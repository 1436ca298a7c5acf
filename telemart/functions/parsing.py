"""Number and date parsing expressions for raw text cells.

All functions return Column expressions built from Spark built-ins, so they
never fail on junk input (ANSI-safe).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with an optional '.' fraction (or a bare fraction), optional
# exponent. Anything else (commas, letters, '--', inner spaces) is junk.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_decimal(col: Column | str) -> Column:
    """Parse a text cell as an exact decimal(38,10), or NULL when it is not a number.

    Only ASCII spaces around the number are ignored. Going through decimal (not double)
    keeps '12.0', '1e3' and '1.234' exact and rejects 'NaN', 'inf' and '12d'.
    """
    s = F.trim(_as_column(col))
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("decimal(38,10)"))


def _plain_int(s: Column) -> Column:
    """A number written with digits only, as nearly all are, as a long; NULL for any other text."""
    value = s.try_cast("long")
    return F.when(value.cast("string") == s, value)


def _once(value: Column, expr) -> Column:
    """``expr(value)`` with ``value`` computed a single time, however often ``expr`` uses it."""
    return F.get(F.transform(F.array(value), expr), F.lit(0))


def _integral_part(s: Column) -> Column:
    """What stands before the point of a number without an exponent, as a long. No digits are rounded."""
    return F.when(s.rlike(NUMBER_PATTERN) & ~F.lower(s).contains("e"), F.substring_index(s, ".", 1).try_cast("long"))


def _whole_number(col: Column | str) -> Column:
    """A parsed number truncated to a long; beyond the range of a long, the nearest long."""
    s = F.trim(_as_column(col))
    exact = F.coalesce(_integral_part(s), parse_decimal(col).try_cast("long"))
    size = F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
    beyond = F.when(size >= 2.0**63, F.lit(2**63 - 1)).when(size <= -(2.0**63), F.lit(-(2**63)))
    return F.coalesce(exact, beyond)


def lenient_int(col: Column | str, default: int | None = None) -> Column:
    """Parse a number and truncate it toward zero; junk gives ``default`` (NULL if None).

    '12.9' -> 12, '1e3' -> 1000, '1.234' -> 1, '-3' -> -3, '1,5' -> default. A number too large
    for a long becomes the largest one, so that range checks see it.
    """
    col = _as_column(col)
    value = F.coalesce(_plain_int(col), _once(col, _whole_number))
    return value if default is None else F.coalesce(value, F.lit(default).cast("long"))


def exact_int(col: Column | str) -> Column:
    """Parse a number that must be integral: '3547719.0' -> 3547719, '1.5' -> NULL."""

    def whole(v: Column) -> Column:
        s, d = F.trim(v), parse_decimal(v)
        fraction = s.rlike(r"\.[0-9]*[1-9]") & ~F.lower(s).contains("e")
        return F.when((d == F.floor(d)) & ~fraction, d.try_cast("long"))

    col = _as_column(col)
    return F.coalesce(_plain_int(col), _once(col, whole))


def split_period(label: Column | str) -> tuple[Column, Column]:
    """Split a 'YYYY-MM' month-column label into (year, month).

    The year is parsed leniently, the month exactly; a label such as '2024-ab' gives a
    NULL month.
    """
    label = _as_column(label)
    return (
        lenient_int(F.substring(label, 1, 4)).cast("int"),
        exact_int(F.substring(label, 6, 2)),
    )


def is_period_label(name: Column | str) -> Column:
    """True for a month-column header: 7 characters, four digits then '-'."""
    name = _as_column(name)
    return (F.length(name) == 7) & name.rlike(r"^[0-9]{4}-")


def month_start_date(year: Column | str, month: Column | str) -> Column:
    """First day of the month, or NULL when the month is outside 1..12 or the year invalid."""
    year, month = _as_column(year), _as_column(month)
    ok = month.between(1, 12) & year.between(1, 9999)
    return F.when(ok, F.make_date(year.cast("int"), month.cast("int"), F.lit(1)))


def exact_sum(col: Column | str) -> Column:
    """The sum of longs; beyond the range of a long, the nearest long instead of an error."""
    total = F.sum(_as_column(col).cast("decimal(38,0)"))
    low, high = (F.lit(v).cast("decimal(38,0)") for v in (-(2**63), 2**63 - 1))
    return F.when(total.isNotNull(), F.greatest(low, F.least(high, total))).cast("long")


def in_int32(col: Column | str) -> Column:
    """True when a long value fits a signed 32-bit integer (NULL stays NULL)."""
    return _as_column(col).between(-(2**31), 2**31 - 1)
