"""Scalar Column expressions: parsing, text classification and exact percentages."""

from telemart.functions.measures import safe_percent, share_pct
from telemart.functions.parsing import (
    exact_int,
    in_int32,
    is_period_label,
    lenient_int,
    month_start_date,
    parse_decimal,
    split_period,
)
from telemart.functions.text import (
    canonical_operator,
    contains_any,
    membership_flag,
    split_measure_null,
    split_measure_zero,
    strip_whitespace,
    title_case,
)

__all__ = [
    "canonical_operator",
    "contains_any",
    "exact_int",
    "in_int32",
    "is_period_label",
    "lenient_int",
    "membership_flag",
    "month_start_date",
    "parse_decimal",
    "safe_percent",
    "share_pct",
    "split_measure_null",
    "split_measure_zero",
    "split_period",
    "strip_whitespace",
    "title_case",
]
