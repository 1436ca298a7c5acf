"""The companies behind the operators, with the spellings of a company merged.

Facts are stored per operator, so small companies vanish in one line for all others. Here the rows of a load
are put through the same rules again with the company in the operator's place.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from telemart.functions.parsing import exact_sum
from telemart.functions.text import canonical_operator
from telemart.operators.joins import bounded_broadcast
from telemart.operators.rows import first_row_per_key, split_valid
from telemart.plans import warehouse as W
from telemart.plans.loads import BROADBAND_GRAIN, BROADBAND_MEASURES, BROADBAND_ORDER, checked_grains, first_mobile_rows
from telemart.session import materialize


@F.pandas_udf(StringType())
def _decomposed(names: pd.Series) -> pd.Series:
    return names.map(lambda name: unicodedata.normalize("NFKD", name), na_action="ignore")


def company_form(name: Column | str) -> Column:
    """The form that all spellings of a company share: 'Telefônica  S.A.' -> 'TELEFONICA S A'.

    Accents, letter case and everything but letters and digits make no difference. Call it on distinct names: it runs in Python.
    """
    plain = F.upper(F.regexp_replace(_decomposed(name), r"\p{M}+", ""))
    return F.trim(F.regexp_replace(plain, r"[^\p{L}\p{Nd}]+", " "))


def spellings(names: DataFrame) -> DataFrame:
    """``empresa, company, rows`` for each distinct ``empresa``, given the rows that carry it.

    NULL names and names without a letter or digit are left out.
    """
    distinct = names.where(F.col("empresa").isNotNull()).groupBy("empresa").agg(F.sum("rows").alias("rows"))
    return distinct.select("empresa", company_form("empresa").alias("company"), "rows").where("company <> ''")


def _company_keys(table: str) -> list[str]:
    return ["company" if key == "id_operadora" else key for key in W.FACT_KEYS[table]]


def mobile_company_facts(journal: DataFrame, months: int, names: DataFrame) -> DataFrame:
    """The first valid row of each month, company and municipality in a mobile load's journal of so many ``months``."""
    named = journal.join(bounded_broadcast(names.select("empresa", "company")), "empresa")
    return first_mobile_rows(named, months, "company")


def broadband_company_sums(staged: DataFrame) -> DataFrame:
    """Sums of staged broadband rows (with ``data_referencia`` and the raw ``empresa``) per member, raw name and the rest of the fact grain."""
    grain = ["empresa" if key == "operator" else key for key in BROADBAND_GRAIN]
    return staged.groupBy(*grain).agg(*[exact_sum(m).alias(m) for m in BROADBAND_MEASURES], F.count("*").alias("rows"))


def broadband_company_facts(sums: DataFrame, names: DataFrame, wh: W.Warehouse) -> DataFrame:
    """The rows of ``broadband_company_sums`` that a load would store if it went by company: valid ones whose key no earlier member has.

    As in the load, keys with a NULL speed or technology never conflict.
    """
    named = sums.join(bounded_broadcast(names.select("empresa", "company")), "empresa")
    grain = ["company" if key == "operator" else key for key in BROADBAND_GRAIN]
    merged = named.groupBy(*grain).agg(*[exact_sum(m).alias(m) for m in BROADBAND_MEASURES])
    valid, _ = split_valid(checked_grains(merged, wh))
    return first_row_per_key(valid, _company_keys(W.FATO_BANDA_LARGA), BROADBAND_ORDER)


def _directory(facts: DataFrame, names: DataFrame, table: str, wh: W.Warehouse) -> DataFrame:
    """One row per company with a fact; its size is that of the service's latest month."""
    states = wh.table(W.DIM_MUNICIPIOS).select("cod_ibge", "sigla_uf")
    served = F.col("served")
    # One step at a time from municipality to state to company: no distinct counts over facts.
    places = facts.groupBy("company", "data_referencia", "cod_ibge").agg(
        F.sum("acessos_total").alias("acessos"), F.max(F.col("acessos_total") > 0).cast("long").alias("served"))
    by_state = places.join(bounded_broadcast(states), "cod_ibge").groupBy("company", "data_referencia", "sigla_uf").agg(
        F.sum("acessos").alias("acessos"), F.sum(served).alias("municipalities"), F.max(served).alias("served"))
    months = by_state.groupBy("company", "data_referencia").agg(
        F.sum("acessos").alias("acessos"), F.sum("municipalities").alias("municipalities"), F.sum(served).alias("states"))
    sizes = ("municipalities", "states", "acessos")
    companies = materialize(months.groupBy("company").agg(
        F.min("data_referencia").alias("first_month"), F.max("data_referencia").alias("last_month"),
        F.max_by(F.struct(*sizes), "data_referencia").alias("size"),
    ), "providers")
    current = F.col("last_month") == companies.select(F.max("last_month")).scalar()
    usual = names.groupBy("company").agg(
        F.min_by("empresa", F.struct(-F.col("rows"), F.col("empresa"))).alias("name"), F.count("*").alias("spellings"))
    return companies.join(usual, "company").select(
        F.lit(table).alias("tabela"), "company", "name", "spellings", canonical_operator("name").alias("operator"),
        "first_month", "last_month", *[F.when(current, F.col("size")[s]).otherwise(0).cast("long").alias(s) for s in sizes],
    )


def provider_directory(mobile_journal: DataFrame, months: int, broadband_staged: DataFrame, wh: W.Warehouse) -> DataFrame:
    """Companies of both services: usual name, number of spellings, operator, months of service and present size.

    ``mobile_journal`` holds the lines of a mobile load with ``months`` in all, ``broadband_staged`` staged rows with their raw names.
    ``municipalities``, ``states`` (those with subscriptions) and ``acessos`` are those of the service's latest month, 0 for a company without facts in it.
    """
    sums = materialize(broadband_company_sums(broadband_staged), "providers")
    mobile_names = materialize(spellings(mobile_journal.select("empresa", F.col("n_months").alias("rows"))), "providers")
    broadband_names = materialize(spellings(sums), "providers")
    return reduce(DataFrame.unionByName, [
        _directory(mobile_company_facts(mobile_journal, months, mobile_names), mobile_names, W.FATO_MOVEL, wh),
        _directory(broadband_company_facts(sums, broadband_names, wh), broadband_names, W.FATO_BANDA_LARGA, wh),
    ])
