"""Scalar expressions: number parsing, labels, operators and exact percentages."""

from __future__ import annotations

from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from telemart.functions import (
    canonical_operator,
    exact_int,
    lenient_int,
    month_start_date,
    safe_percent,
    split_period,
    title_case,
)
from telemart.sources.lines import header_names, null_tokens, split_fields


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("raw, expected", [
    ("12.9", 12), ("-12.9", -12), ("1e3", 1000), ("1.234", 1), ("1,5", None), ("x", None), ("--", None),
    ("-3", -3), ("3000000000", 3000000000), (" 42 ", 42), ("+7", 7), ("5.", 5), (".5", 0), ("", None),
    (None, None), ("NaN", None), ("inf", None), ("12d", None), ("1 2", None), ("\t12", None),
    ("12.99999999999", 12), ("-12.99999999999", -12), ("-.5", 0), ("1.9e1", 19), ("99999999999999999999.5", 2**63 - 1),
])
def test_lenient_int(spark, raw, expected):
    assert one(spark, lenient_int, raw) == expected


def test_lenient_int_default(spark):
    assert one(spark, lambda c: lenient_int(c, 0), "1,5") == 0
    assert one(spark, lambda c: lenient_int(c, 2020), "n/d") == 2020


@pytest.mark.parametrize("raw, expected", [
    ("3547719.0", 3547719), ("1.5", None), ("01", 1), ("13", 13), ("jan", None), ("1e1", 10), ("2.50e1", 25),
    ("3550308.00000000001", None), ("3550308.", 3550308), ("3550308.000000000000", 3550308), (".0", 0),
])
def test_exact_int(spark, raw, expected):
    assert one(spark, exact_int, raw) == expected


@pytest.mark.parametrize("label, expected", [
    ("2024-01", (2024, 1)), ("2024-12", (2024, 12)), ("2024-ab", (2024, None)), ("2024-13", (2024, 13)),
])
def test_split_period(spark, label, expected):
    row = spark.createDataFrame([(label,)], "v string").select(*split_period("v")).first()
    assert tuple(row) == expected


def test_month_start_date(spark):
    import datetime as dt

    df = spark.createDataFrame([(2024, 1), (2024, 12), (2024, 13), (2024, 0), (2024, None)], "y int, m long")
    got = [r[0] for r in df.select(month_start_date("y", "m")).collect()]
    assert got == [dt.date(2024, 1, 1), dt.date(2024, 12, 1), None, None, None]


@pytest.mark.parametrize("raw, expected", [
    ("WI-FI", "Wi-Fi"), (" hfc ", "Hfc"), ("Cabo de fibra", "Cabo De Fibra"), ("xDSL", "Xdsl"),
    ("ADSL2", "Adsl2"), ("4g", "4G"), ("\tFTTH ", "Ftth"), ("RÁDIO", "Rádio"), (None, None), ("", ""),
])
def test_title_case(spark, raw, expected):
    assert one(spark, title_case, raw) == expected


@pytest.mark.parametrize("raw, expected", [
    ("CLARO S.A.", "Claro"), ("claro s.a ", "Claro"), ("Telefônica Brasil", "Vivo"), ("TELEFONICA", "Vivo"),
    ("VIVO REDE NACIONAL", "Vivo"), ("OPTIMUS NET", "TIM"), ("Goias Net", "Oi"), ("SKY SERVICOS", "SKY"),
    ("Rede Local", "Outras"), (None, "Outras"), ("Telefônica", "Outras"),
])
def test_canonical_operator(spark, raw, expected):
    assert one(spark, canonical_operator, raw) == expected


def _half_away(n: int, d: int):
    if d == 0:
        return None
    q = Fraction(n * 100, d)
    sign = -1 if q < 0 else 1
    q = abs(q)
    k = int(q * 100)
    if q * 100 - k >= Fraction(1, 2):
        k += 1
    return sign * Fraction(k, 100)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(-10**12, 10**12)), min_size=1, max_size=30))
def test_safe_percent_matches_exact_rounding(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(safe_percent("n", "d")).collect()]
    for (n, d), g in zip(pairs, got):
        want = _half_away(n, d)
        assert (g is None and want is None) or Fraction(g) == want


def test_safe_percent_ties_round_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (1, 3), (2, 3), (0, 5), (5, 0), (None, 5)], "n long, d long")
    got = [None if r[0] is None else str(r[0]) for r in df.select(safe_percent("n", "d")).collect()]
    assert got == ["12.50", "-12.50", "33.33", "66.67", "0.00", None, None]


@pytest.mark.parametrize("line, expected", [
    ("a;b;c", ["a", "b", "c"]), ("a;;c", ["a", "", "c"]), (";a", ["", "a"]), ("a;", ["a", ""]),
    ('"Rede; Sul";1', ["Rede; Sul", "1"]), ('"a""b";c', ['a"b', "c"]), ('"ab"c;d', ['"ab"c', "d"]),
])
def test_split_fields(spark, line, expected):
    assert one(spark, split_fields, line) == expected


def test_null_tokens(spark):
    cells = ["", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "<NA>", "#NA",
             "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN", "na", " NA", "0"]
    got = one(spark, null_tokens, cells, "array<string>")
    assert got == [None] * 19 + ["na", " NA", "0"]


def test_header_names(spark):
    got = one(spark, header_names, "\ufeffEmpresa; Código IBGE Município ;ANO;Mês")
    assert got == ["empresa", "código_ibge_município", "ano", "mês"]
