"""Time-series tables over the warehouse: a gap-free municipality panel, the spread of 5G, rejected rows.

Facts are summed to municipality and month before anything is joined, so only small rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemart.functions.measures import safe_percent
from telemart.operators.joins import bounded_broadcast
from telemart.plans import warehouse as W

PLACE_MONTH = ["cod_ibge", "data_referencia"]


def _sums(facts: DataFrame, **measures: str) -> DataFrame:
    return facts.groupBy(*PLACE_MONTH).agg(*[F.sum(c).cast("long").alias(name) for name, c in measures.items()])


def municipality_panel(wh: W.Warehouse) -> DataFrame:
    """One row per stored municipality and calendar month between the first and last month of the facts.

    Totals are NULL where a municipality has no fact, so a gap differs from zero; so are changes from
    or to a gap. Without facts the panel is empty.
    """
    mobile, broadband = wh.table(W.FATO_MOVEL), wh.table(W.FATO_BANDA_LARGA)
    months = mobile.select("data_referencia").union(broadband.select("data_referencia"))
    first, last = months.agg(F.min("data_referencia"), F.max("data_referencia")).first()
    calendar = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month"))
    grid = wh.table(W.DIM_MUNICIPIOS).select(
        "cod_ibge", "nome_municipio", "sigla_uf", F.explode(calendar).alias("data_referencia")
    )
    panel = grid.join(_sums(mobile, movel="acessos_total", movel_5g="acessos_5g"), PLACE_MONTH, "left").join(
        _sums(broadband, banda_larga="acessos_total", fibra="acessos_fibra"), PLACE_MONTH, "left"
    )
    earlier = Window.partitionBy("cod_ibge").orderBy("data_referencia")
    return panel.select(
        *PLACE_MONTH, "nome_municipio", "sigla_uf", "movel", "movel_5g", "banda_larga", "fibra",
        *[(F.col(c) - F.lag(c).over(earlier)).alias(f"{c}_change") for c in ("movel", "banda_larga")],
    )


def rollout_5g(wh: W.Warehouse) -> DataFrame:
    """Per state and month of the mobile facts: municipalities that 5G newly reached, and reached so far.

    A municipality stays reached after its first month with a 5G subscription.
    """
    facts = wh.table(W.FATO_MOVEL)
    places = wh.table(W.DIM_MUNICIPIOS).select("cod_ibge", "sigla_uf")
    # at most twelve months for each year of the loaded window
    months = [F.lit(r[0]) for r in facts.select("data_referencia").distinct().collect()]
    calendar = F.array(*months).cast("array<date>")
    grid = places.groupBy("sigla_uf").agg(F.count("*").alias("municipalities")).withColumn(
        "data_referencia", F.explode(calendar)
    )
    starts = facts.where("acessos_5g > 0").groupBy("cod_ibge").agg(F.min("data_referencia").alias("data_referencia"))
    new = starts.join(places, "cod_ibge").groupBy("sigla_uf", "data_referencia").agg(F.count("*").alias("new"))
    so_far = Window.partitionBy("sigla_uf").orderBy("data_referencia")
    return (
        grid.join(new, ["sigla_uf", "data_referencia"], "left")
        .withColumn("new_municipalities", F.coalesce("new", F.lit(0)).cast("long"))
        .withColumn("reached", F.sum("new_municipalities").over(so_far))
        .withColumn("reached_pct", safe_percent(F.col("reached"), F.col("municipalities")).cast("decimal(38,2)"))
        .select("sigla_uf", "data_referencia", "new_municipalities", "reached", "municipalities", "reached_pct")
    )


def quarantine_summary(rejected: DataFrame, table: str, members: DataFrame) -> DataFrame:
    """Rejected rows of one load per member and reason; a row with several reasons counts under each.

    ``members`` (archive, member_idx, member) names the members. ``member_rejected`` counts each of a
    member's rejected rows once.
    """
    member = ["archive", "member_idx"]
    # few distinct sets of reasons exist, so rows are counted per set before the sets are taken apart
    sets = rejected.groupBy(*member, F.array_sort(F.array_distinct("reasons")).alias("reasons")).agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy(*member))
    reasons = sets.withColumn("member_rejected", total).select(*member, "member_rejected", "n", F.explode("reasons").alias("reason"))
    counted = reasons.groupBy(*member, "member_rejected", "reason").agg(F.sum("n").alias("rows"))
    return counted.join(bounded_broadcast(members), member, "left").select(
        F.lit(table).alias("tabela_destino"), *member, "reason", "member", "rows", "member_rejected"
    )
