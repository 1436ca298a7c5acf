"""Monthly series of the stored facts: counts that break with the months around them, and forecasts.

Facts are summed to a series' months first, so what follows handles one small row a month.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemart.operators.joins import bounded_broadcast
from telemart.operators.rows import computed_once
from telemart.plans import warehouse as W

FACTS = (W.FATO_MOVEL, W.FATO_BANDA_LARGA)


def _monthly(wh: W.Warehouse, *series: str) -> DataFrame:
    """Subscriptions of both fact tables per ``series`` and month."""
    sums = [
        wh.table(table).groupBy(*series, "data_referencia").agg(F.sum("acessos_total").cast("long").alias("acessos"))
        .select(F.lit(table).alias("tabela"), *series, "data_referencia", "acessos")
        for table in FACTS
    ]
    return reduce(DataFrame.unionByName, sums)


def median_of(values: Column) -> Column:
    """The median of an array of numbers; of an even number of them, the mean of the middle two."""
    ordered, size = F.sort_array(values), F.size(values)
    return (F.get(ordered, ((size - 1) / 2).cast("int")) + F.get(ordered, (size / 2).cast("int"))) / F.lit(2.0)


def suspect_counts(wh: W.Warehouse, reach: int = 6, min_months: int = 7, tolerance: float = 5.0) -> DataFrame:
    """Months of an operator in a municipality whose subscriptions don't fit the months around them.

    A month is compared with the median of the months up to ``reach`` months away, itself included, if
    there are ``min_months`` of them. It is suspect if it lies more than ``tolerance`` times as far from that
    median as these months do in the median. Months without facts are absent, not zero.
    """
    number = F.year("data_referencia") * 12 + F.month("data_referencia")
    around = Window.partitionBy("tabela", "id_operadora", "cod_ibge").orderBy("number").rangeBetween(-reach, reach)
    near = _monthly(wh, "id_operadora", "cod_ibge").withColumn("number", number).withColumn("near", F.collect_list("acessos").over(around))
    judged = computed_once(near.where(F.size("near") >= min_months), expected=median_of(F.col("near")))
    judged = computed_once(judged, distances=F.transform("near", lambda count: F.abs(count - F.col("expected"))))
    judged = computed_once(judged, spread=median_of(F.col("distances")))
    return judged.where(F.abs(F.col("acessos") - F.col("expected")) > tolerance * F.col("spread")).select(
        "tabela", "id_operadora", "cod_ibge", "data_referencia", "acessos", "expected", "spread"
    )


LEVEL_SPANS = (3, 6, 12)


def expected_level(counts: np.ndarray, ahead: int) -> float:
    """The median of a series' latest months: of as many as would have foretold its own past best.

    Counts shift to new levels and single months are off, so a few months' median is tried against longer
    ones at every month of the last ``4 * ahead`` that has ``ahead`` known months after it.
    """
    origins = range(max(ahead, len(counts) - 4 * ahead), len(counts) - ahead + 1)

    def error(span: int) -> float:
        return sum(np.abs(counts[at : at + ahead] - np.median(counts[max(0, at - span) : at])).sum() for at in origins)

    return float(np.median(counts[-min(LEVEL_SPANS, key=error) :]))


FORECAST = "tabela string, sigla_uf string, kind string, data_referencia date, actual long, forecast double"


def subscription_forecast(wh: W.Warehouse, ahead: int = 6) -> DataFrame:
    """Subscriptions of each state and fact table in the ``ahead`` months after the last, and a test of the method.

    Rows of kind 'test' foretell the last ``ahead`` known months from those before them; tables that span
    less than twice as many months have none. Months without facts count as 0.
    """
    places = wh.table(W.DIM_MUNICIPIOS).select("cod_ibge", "sigla_uf")
    number = (F.year("data_referencia") * 12 + F.month("data_referencia") - 1).alias("number")
    states = _monthly(wh, "cod_ibge").join(bounded_broadcast(places), "cod_ibge").groupBy("tabela", "sigla_uf", number).agg(
        F.sum("acessos").alias("acessos")
    )
    spans = states.groupBy("tabela").agg(F.min("number").alias("first"), F.max("number").alias("last"))  # a row per fact table

    def forecasts(months: pd.DataFrame) -> pd.DataFrame:
        table, state, first, last = months.loc[0, ["tabela", "sigla_uf", "first", "last"]]
        counts = np.zeros(last - first + 1)
        counts[months["number"] - first] = months["acessos"]
        rows = []
        for kind, known in (("test", len(counts) - ahead), ("future", len(counts))):
            if kind == "test" and len(counts) < 2 * ahead:
                continue
            level = expected_level(counts[:known], ahead)
            for at in range(known, known + ahead):
                date = pd.Timestamp((first + at) // 12, (first + at) % 12 + 1, 1).date()
                rows.append((table, state, kind, date, int(counts[at]) if kind == "test" else None, level))
        return pd.DataFrame(rows, columns=["tabela", "sigla_uf", "kind", "data_referencia", "actual", "forecast"]).astype({"actual": "Int64"})

    # a group holds one row a month
    return states.join(F.broadcast(spans), "tabela").groupBy("tabela", "sigla_uf").applyInPandas(forecasts, FORECAST)
