"""Monthly series against plain Python over small made-up facts."""

from __future__ import annotations

import datetime as dt
import random
from statistics import median

from telemart.plans import series
from telemart.plans import warehouse as W

from .builders import warehouse_with_municipalities

FACT = "data_referencia date, id_operadora short, cod_ibge int, acessos_total int"


def month(number: int) -> dt.date:
    return dt.date(2020 + number // 12, number % 12 + 1, 1)


def store(wh, table: str, rows: list[tuple]) -> None:
    facts = wh.spark.createDataFrame(rows, FACT)
    missing = [name for name in W.schema_of(table).fieldNames() if name not in facts.columns]
    wh.append(facts.selectExpr("*", *[f"null as {name}" for name in missing]), table)


def test_suspect_counts_equal_plain_python(spark, scratch):
    wh = warehouse_with_municipalities(spark, scratch)
    chance = random.Random(5)
    counts = {
        (table, operator, code, n): chance.choice([0, 900, 1500]) if chance.random() < 0.1 else 1000 + chance.randrange(20) * (operator - 1)
        for table in series.FACTS for operator in (1, 2) for code in (3550308, 3509502) for n in range(30) if chance.random() < 0.8
    }
    for table in series.FACTS:
        rows = [(month(n), operator, code, part) for (t, operator, code, n), c in counts.items() if t == table for part in (c // 2, c - c // 2)]
        store(wh, table, rows)
    expected = set()
    for (*key, n), count in counts.items():
        near = [counts[(*key, m)] for m in range(n - 6, n + 7) if (*key, m) in counts]
        middle = median(near)
        spread = median(abs(c - middle) for c in near)
        if len(near) >= 7 and abs(count - middle) > 5 * spread:
            expected.add((*key, month(n), count, middle, spread))
    found = [tuple(r) for r in series.suspect_counts(wh).collect()]
    assert expected and len(found) == len(expected) and set(found) == expected


def test_forecasts_follow_the_latest_level_and_learn_from_the_past_only(spark, scratch):
    found = []
    for last_months in (200, 900):
        wh = warehouse_with_municipalities(spark, f"{scratch}/{last_months}")
        counts = [100] * 12 + [200] * 11 + [0] + [last_months] * 6  # a new level, one gap, then the test months
        store(wh, W.FATO_MOVEL, [(month(n), 1, 3550308, c) for n, c in enumerate(counts) if c])
        store(wh, W.FATO_BANDA_LARGA, [(month(n), 1, code, 7) for n in range(11) for code in (3550308, 3304557)])
        found.append({(r.tabela, r.sigla_uf, r.kind, r.data_referencia): (r.actual, r.forecast) for r in series.subscription_forecast(wh).collect()})
    mobile, fixed = series.FACTS
    for last_months, rows in zip((200, 900), found, strict=True):
        assert [rows[mobile, "SP", "test", month(n)] for n in range(24, 30)] == [(last_months, 200.0)] * 6
        assert [rows[mobile, "SP", "future", month(n)] for n in range(30, 36)] == [(None, float(last_months))] * 6
        assert [rows[fixed, state, "future", month(n)] for state in ("SP", "RJ") for n in range(11, 17)] == [(None, 7.0)] * 12
        assert len(rows) == 24  # eleven months are too few for a test


def test_series_of_an_empty_warehouse(spark, scratch):
    wh = warehouse_with_municipalities(spark, scratch)
    assert series.suspect_counts(wh).count() == series.subscription_forecast(wh).count() == 0
