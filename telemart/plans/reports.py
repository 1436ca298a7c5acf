"""Reports over the warehouse: market share, technology mix, penetration and more.

Facts are joined to the (bounded) dimensions by broadcast hash joins after a size
check, then aggregated with partial (map-side) aggregation, so only small grouped rows
cross the shuffle. Shares use exact integer rounding (``safe_percent``). Latest-month
reports filter the month-partitioned facts with a scalar subquery on the table's
single latest month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemart import presets
from telemart.functions.measures import safe_percent, share_pct
from telemart.operators.joins import bounded_broadcast
from telemart.operators.rows import latest_snapshot
from telemart.plans import warehouse as W

MOBILE_FACT_COLUMNS = (
    "ano", "mes", "data_referencia", "id_operadora", "cod_ibge", "acessos_total",
    "acessos_prepago", "acessos_pospago", "acessos_2g", "acessos_3g", "acessos_4g",
    "acessos_5g", "fonte_arquivo",
)
BROADBAND_FACT_COLUMNS = (
    "ano", "mes", "data_referencia", "id_operadora", "cod_ibge", "acessos_total",
    "velocidade_contratada", "tecnologia", "acessos_fibra", "acessos_cabo", "acessos_xdsl",
    "acessos_radio", "acessos_satelite", "fonte_arquivo",
)


def geography(wh: W.Warehouse) -> DataFrame:
    """Municipality -> state -> region, one row per stored municipality (inner joins)."""
    states = wh.table(W.DIM_ESTADOS)
    regions = wh.table(W.DIM_REGIOES)
    return (
        wh.table(W.DIM_MUNICIPIOS)
        .join(F.broadcast(states), "sigla_uf", "inner")
        .join(F.broadcast(regions), "id_regiao", "inner")
        .select("cod_ibge", "nome_municipio", "capital", "sigla_uf", "nome_estado", "id_regiao", "nome_regiao")
    )


def with_geography(facts: DataFrame, wh: W.Warehouse) -> DataFrame:
    """Attach municipality, state and region attributes (inner join; broken chains drop)."""
    return facts.join(bounded_broadcast(geography(wh)), "cod_ibge", "inner")


def with_operator(facts: DataFrame, wh: W.Warehouse) -> DataFrame:
    ops = wh.table(W.DIM_OPERADORAS).select("id_operadora", "nome_operadora", "grupo_economico")
    return facts.join(F.broadcast(ops), "id_operadora", "inner")


def _pct(num: str, den: str):
    return safe_percent(F.col(num), F.col(den))


# --------------------------------------------------------------------------- mobile

def market_share(wh: W.Warehouse, facts: DataFrame | None = None) -> DataFrame:
    """Each operator's mobile subscriptions and share per month and state.

    ``facts`` defaults to the whole mobile fact table; pass a month-filtered subset to
    recompute only those months.
    """
    facts = wh.table(W.FATO_MOVEL) if facts is None else facts
    f = with_operator(with_geography(facts, wh), wh)
    g = f.groupBy(
        "data_referencia", "ano", "mes", "sigla_uf", "nome_estado", "nome_regiao",
        "nome_operadora", "grupo_economico",
    ).agg(F.sum("acessos_total").cast("long").alias("acessos"))
    g = g.withColumn(
        "total_uf", F.sum("acessos").over(Window.partitionBy("data_referencia", "sigla_uf")).cast("long")
    )
    return g.withColumn("market_share_pct", _pct("acessos", "total_uf")).select(
        "data_referencia", "ano", "mes", "sigla_uf", "nome_estado", "nome_regiao", "nome_operadora",
        "grupo_economico", "acessos", "total_uf", "market_share_pct",
    )


def penetration_4g5g(wh: W.Warehouse, null_as_zero: bool = False) -> DataFrame:
    """Per municipality in the table's latest month: totals, 4G, 5G and their share.

    ``pct_4g5g`` is NULL when either sum is NULL (a town with no 5G row shows NULL, not
    its 4G share) unless ``null_as_zero``, which counts a NULL sum as 0.
    """
    facts = latest_snapshot(wh.table(W.FATO_MOVEL), "data_referencia")
    f = with_geography(facts, wh)
    g = f.groupBy(
        "cod_ibge", "nome_municipio", "sigla_uf", "nome_estado", "nome_regiao", "data_referencia"
    ).agg(
        F.sum("acessos_total").cast("long").alias("acessos_total"),
        F.sum("acessos_4g").cast("long").alias("acessos_4g"),
        F.sum("acessos_5g").cast("long").alias("acessos_5g"),
    )
    if null_as_zero:
        num = F.coalesce(F.col("acessos_4g"), F.lit(0)) + F.coalesce(F.col("acessos_5g"), F.lit(0))
    else:
        num = F.col("acessos_4g") + F.col("acessos_5g")
    return g.withColumn("pct_4g5g", safe_percent(num, F.col("acessos_total")))


def national_operator_share(wh: W.Warehouse) -> DataFrame:
    f = with_operator(wh.table(W.FATO_MOVEL), wh)
    g = f.groupBy("data_referencia", "nome_operadora").agg(F.sum("acessos_total").cast("long").alias("acessos"))
    g = g.withColumn("total", F.sum("acessos").over(Window.partitionBy("data_referencia")).cast("long"))
    return g.withColumn("share_pct", _pct("acessos", "total"))


def regional_operator_share(wh: W.Warehouse) -> DataFrame:
    f = with_operator(with_geography(wh.table(W.FATO_MOVEL), wh), wh)
    g = f.groupBy("data_referencia", "nome_regiao", "nome_operadora").agg(
        F.sum("acessos_total").cast("long").alias("acessos")
    )
    g = g.withColumn(
        "total_regiao", F.sum("acessos").over(Window.partitionBy("data_referencia", "nome_regiao")).cast("long")
    )
    return g.withColumn("share_pct", _pct("acessos", "total_regiao"))


def market_concentration_hhi(wh: W.Warehouse, shares: DataFrame | None = None) -> DataFrame:
    """Herfindahl-Hirschman index per month and state from unrounded operator shares."""
    ms = shares if shares is not None else market_share(wh)
    s = ms.where(F.col("total_uf") > 0).withColumn("share", share_pct("acessos", "total_uf"))
    return s.groupBy("data_referencia", "sigla_uf").agg(
        F.sum(F.col("share") * F.col("share")).alias("hhi"),
        F.count_if(F.col("acessos") > 0).alias("operators"),
        F.max("share").alias("leader_share"),
    )


def market_leader_by_state(wh: W.Warehouse, shares: DataFrame | None = None) -> DataFrame:
    """Operators with the top subscriptions of each month and state (ties kept), and the
    margin over the next distinct lower value."""
    ms = shares if shares is not None else market_share(wh)
    w = Window.partitionBy("data_referencia", "sigla_uf")
    s = ms.where(F.col("total_uf") > 0).withColumn("top", F.max("acessos").over(w))
    s = s.withColumn("runner_up", F.max(F.when(F.col("acessos") < F.col("top"), F.col("acessos"))).over(w))
    return s.where(F.col("acessos") == F.col("top")).select(
        "data_referencia", "sigla_uf", "nome_operadora", "acessos", "market_share_pct",
        (F.col("top") - F.col("runner_up")).cast("long").alias("lead_margin"),
    )


def operator_share_change(wh: W.Warehouse, shares: DataFrame | None = None) -> DataFrame:
    """Month-over-month change of each operator's state share (consecutive months only)."""
    ms = shares if shares is not None else market_share(wh)
    cur = ms.select("data_referencia", "sigla_uf", "nome_operadora", "market_share_pct")
    prev = ms.select(
        F.add_months("data_referencia", 1).alias("data_referencia"), "sigla_uf", "nome_operadora",
        F.col("market_share_pct").alias("prev_share_pct"),
    )
    j = cur.join(prev, ["data_referencia", "sigla_uf", "nome_operadora"], "inner")
    return j.withColumn(
        "change_pp", (F.col("market_share_pct") - F.col("prev_share_pct")).cast("decimal(38,2)")
    )


def mobile_generation_mix(wh: W.Warehouse) -> DataFrame:
    f = with_geography(wh.table(W.FATO_MOVEL), wh)
    return f.groupBy("data_referencia", "sigla_uf").agg(
        F.sum("acessos_total").cast("long").alias("acessos"),
        *[F.sum(c).cast("long").alias(c) for c in ("acessos_2g", "acessos_3g", "acessos_4g", "acessos_5g")],
    )


def prepaid_postpaid_mix(wh: W.Warehouse) -> DataFrame:
    f = with_operator(with_geography(wh.table(W.FATO_MOVEL), wh), wh)
    g = f.groupBy("data_referencia", "sigla_uf", "nome_operadora").agg(
        F.sum("acessos_total").cast("long").alias("acessos"),
        F.sum("acessos_prepago").cast("long").alias("prepago"),
        F.sum("acessos_pospago").cast("long").alias("pospago"),
    )
    return g.withColumn("prepaid_pct", _pct("prepago", "acessos"))


def penetration_4g5g_by_state(wh: W.Warehouse) -> DataFrame:
    facts = latest_snapshot(wh.table(W.FATO_MOVEL), "data_referencia")
    g = with_geography(facts, wh).groupBy("sigla_uf", "nome_regiao", "data_referencia").agg(
        F.sum("acessos_total").cast("long").alias("acessos_total"),
        F.sum("acessos_4g").cast("long").alias("acessos_4g"),
        F.sum("acessos_5g").cast("long").alias("acessos_5g"),
    )
    return g.withColumn("pct_4g5g", safe_percent(F.col("acessos_4g") + F.col("acessos_5g"), F.col("acessos_total")))


def penetration_4g5g_history(wh: W.Warehouse) -> DataFrame:
    g = with_geography(wh.table(W.FATO_MOVEL), wh).groupBy("cod_ibge", "data_referencia", "sigla_uf").agg(
        F.sum("acessos_total").cast("long").alias("acessos_total"),
        F.sum("acessos_4g").cast("long").alias("acessos_4g"),
        F.sum("acessos_5g").cast("long").alias("acessos_5g"),
    )
    return g.withColumn("pct_4g5g", safe_percent(F.col("acessos_4g") + F.col("acessos_5g"), F.col("acessos_total")))


def operators_per_municipality(wh: W.Warehouse) -> DataFrame:
    facts = latest_snapshot(wh.table(W.FATO_MOVEL), "data_referencia")
    return with_geography(facts, wh).groupBy("cod_ibge", "sigla_uf").agg(
        F.count_distinct(F.when(F.col("acessos_total") > 0, F.col("id_operadora"))).cast("long").alias("operators"),
        F.sum("acessos_total").cast("long").alias("acessos"),
    )


def top_municipalities_5g(wh: W.Warehouse, top: int = 10) -> DataFrame:
    """Top municipalities per state by 5G subscriptions in the latest month (ties share a
    rank; ranks up to ``top`` are kept, so ties may give more rows)."""
    p = penetration_4g5g(wh).where(F.col("acessos_5g") > 0)
    w = Window.partitionBy("sigla_uf").orderBy(F.col("acessos_5g").desc())
    return p.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= top).select(
        "sigla_uf", "cod_ibge", "nome_municipio", "acessos_5g", "rank"
    )


def latest_mobile_snapshot(wh: W.Warehouse) -> DataFrame:
    return latest_snapshot(wh.table(W.FATO_MOVEL), "data_referencia").select(*MOBILE_FACT_COLUMNS)


def state_month_totals(wh: W.Warehouse) -> DataFrame:
    g = with_geography(wh.table(W.FATO_MOVEL), wh).groupBy("data_referencia", "sigla_uf", "id_operadora").agg(
        F.sum("acessos_total").cast("long").alias("operator_total")
    )
    return g.withColumn(
        "state_total", F.sum("operator_total").over(Window.partitionBy("data_referencia", "sigla_uf")).cast("long")
    )


def mobile_fact_geography(wh: W.Warehouse) -> DataFrame:
    f = with_operator(with_geography(wh.table(W.FATO_MOVEL), wh), wh)
    return f.select(
        "data_referencia", "id_operadora", "nome_operadora", "cod_ibge", "nome_municipio", "capital",
        "sigla_uf", "nome_estado", "nome_regiao", "acessos_total", "acessos_4g", "acessos_5g",
    )


def municipality_coverage_gaps(wh: W.Warehouse) -> DataFrame:
    """Stored municipalities without a mobile fact in the latest month, with their last
    month that had one (NULL if never)."""
    facts = wh.table(W.FATO_MOVEL)
    latest = facts.select(F.max("data_referencia")).scalar()
    last = facts.groupBy("cod_ibge").agg(F.max("data_referencia").alias("last_month"))
    dims = wh.table(W.DIM_MUNICIPIOS)
    return dims.join(last, "cod_ibge", "left").where(
        F.col("last_month").isNull() | (F.col("last_month") < latest)
    ).select("cod_ibge", "nome_municipio", "sigla_uf", "last_month")


def capital_municipalities(wh: W.Warehouse) -> DataFrame:
    return wh.table(W.DIM_MUNICIPIOS).where(F.col("capital")).select("cod_ibge", "nome_municipio", "sigla_uf")


def approx_municipality_total_quantiles(wh: W.Warehouse, accuracy: int = 10000) -> DataFrame:
    """Per month: municipality count and approximate median / 90th percentile of the
    per-municipality totals (rank error at most n / accuracy)."""
    totals = wh.table(W.FATO_MOVEL).groupBy("data_referencia", "cod_ibge").agg(
        F.sum("acessos_total").cast("long").alias("total")
    )
    return totals.groupBy("data_referencia").agg(
        F.count(F.lit(1)).alias("municipalities"),
        F.percentile_approx("total", 0.5, accuracy).cast("long").alias("p50"),
        F.percentile_approx("total", 0.9, accuracy).cast("long").alias("p90"),
    )


# --------------------------------------------------------------------------- broadband

def technology_mix(wh: W.Warehouse) -> DataFrame:
    """Broadband subscriptions per month, state and technology, with medium totals."""
    f = with_geography(wh.table(W.FATO_BANDA_LARGA), wh)
    return f.groupBy("data_referencia", "ano", "mes", "nome_regiao", "sigla_uf", "tecnologia").agg(
        F.sum("acessos_total").cast("long").alias("acessos"),
        *[F.sum(c).cast("long").alias(c) for c in presets.MEDIUM_RULES],
    )


def technology_mix_national(wh: W.Warehouse) -> DataFrame:
    f = with_geography(wh.table(W.FATO_BANDA_LARGA), wh)
    return f.groupBy("data_referencia", "tecnologia").agg(
        F.sum("acessos_total").cast("long").alias("acessos"),
        *[F.sum(c).cast("long").alias(c) for c in presets.MEDIUM_RULES],
    )


def broadband_speed_mix(wh: W.Warehouse) -> DataFrame:
    g = with_geography(wh.table(W.FATO_BANDA_LARGA), wh).groupBy(
        "data_referencia", "sigla_uf", "velocidade_contratada"
    ).agg(F.sum("acessos_total").cast("long").alias("acessos"))
    total = F.sum("acessos").over(Window.partitionBy("data_referencia", "sigla_uf"))
    return g.withColumn("share_pct", safe_percent(F.col("acessos"), total))


def fiber_share_by_municipality(wh: W.Warehouse) -> DataFrame:
    facts = latest_snapshot(wh.table(W.FATO_BANDA_LARGA), "data_referencia")
    g = with_geography(facts, wh).groupBy("cod_ibge", "sigla_uf", "data_referencia").agg(
        F.sum("acessos_total").cast("long").alias("acessos"),
        F.sum("acessos_fibra").cast("long").alias("acessos_fibra"),
    )
    return g.withColumn("fiber_pct", _pct("acessos_fibra", "acessos"))


def broadband_operator_share(wh: W.Warehouse) -> DataFrame:
    f = with_operator(with_geography(wh.table(W.FATO_BANDA_LARGA), wh), wh)
    g = f.groupBy("data_referencia", "sigla_uf", "nome_operadora").agg(
        F.sum("acessos_total").cast("long").alias("acessos")
    )
    g = g.withColumn(
        "total_uf", F.sum("acessos").over(Window.partitionBy("data_referencia", "sigla_uf")).cast("long")
    )
    return g.withColumn("share_pct", _pct("acessos", "total_uf"))


def broadband_yoy_growth(wh: W.Warehouse) -> DataFrame:
    g = with_geography(wh.table(W.FATO_BANDA_LARGA), wh).groupBy("data_referencia", "sigla_uf").agg(
        F.sum("acessos_total").cast("long").alias("acessos")
    )
    prev = g.select(
        F.add_months("data_referencia", 12).alias("data_referencia"), "sigla_uf",
        F.col("acessos").alias("prev_year_acessos"),
    )
    j = g.join(prev, ["data_referencia", "sigla_uf"], "inner")
    return j.withColumn(
        "growth_pct", safe_percent(F.col("acessos") - F.col("prev_year_acessos"), F.col("prev_year_acessos"))
    )


def broadband_small_providers_share(wh: W.Warehouse) -> DataFrame:
    f = with_operator(with_geography(wh.table(W.FATO_BANDA_LARGA), wh), wh)
    g = f.groupBy("data_referencia", "sigla_uf").agg(
        F.coalesce(
            F.sum(F.when(F.col("nome_operadora") == presets.OTHER_OPERATOR, F.col("acessos_total"))),
            F.lit(0),
        ).cast("long").alias("outras"),
        F.sum("acessos_total").cast("long").alias("total"),
    )
    return g.withColumn("outras_pct", _pct("outras", "total"))


# --------------------------------------------------------------------------- both services

def state_service_summary(wh: W.Warehouse) -> DataFrame:
    m = with_geography(wh.table(W.FATO_MOVEL), wh).groupBy("data_referencia", "sigla_uf").agg(
        F.sum("acessos_total").cast("long").alias("mobile"),
        F.count_distinct("cod_ibge").cast("long").alias("municipalities_mobile"),
    )
    b = with_geography(wh.table(W.FATO_BANDA_LARGA), wh).groupBy("data_referencia", "sigla_uf").agg(
        F.sum("acessos_total").cast("long").alias("broadband"),
        F.count_distinct("cod_ibge").cast("long").alias("municipalities_broadband"),
    )
    return m.join(b, ["data_referencia", "sigla_uf"], "full_outer").select(
        "data_referencia", "sigla_uf", "mobile", "broadband", "municipalities_mobile", "municipalities_broadband"
    )


def operator_footprint(wh: W.Warehouse) -> DataFrame:
    """Municipalities and states that each operator serves, per service and month.

    Facts are summed to municipalities, then to states, so places are counted without a distinct count.
    """
    place = ["data_referencia", "id_operadora", "cod_ibge"]
    facts = [
        wh.table(table).groupBy(*place).agg(F.sum("acessos_total").alias("acessos"), F.max("acessos_total").alias("most"))
        .withColumn("service", F.lit(service))
        for table, service in ((W.FATO_MOVEL, presets.MOBILE), (W.FATO_BANDA_LARGA, presets.BROADBAND))
    ]
    group = ["service", "data_referencia", "nome_operadora"]
    states = with_operator(with_geography(facts[0].unionByName(facts[1]), wh), wh).groupBy(*group, "sigla_uf").agg(
        F.count_if(F.col("most") > 0).alias("municipalities"), F.sum("acessos").alias("acessos")
    )
    return states.groupBy(*group).agg(
        F.sum("municipalities").cast("long").alias("municipalities"),
        F.count_if(F.col("municipalities") > 0).cast("long").alias("states"),
        F.sum("acessos").cast("long").alias("acessos"),
    )
