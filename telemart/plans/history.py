"""What successive deliveries published: every value a fact ever had, and how much each delivery brought.

Both read the journals of the loads, so raw files are not unpacked again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemart import presets
from telemart.functions.measures import safe_percent
from telemart.plans import warehouse as W
from telemart.plans.deliveries import Delivery
from telemart.plans.loads import offered_rows, read_journal
from telemart.plans.staging import MEDIUM_BUCKETS, MOBILE_BUCKETS

KEYS = list(dict.fromkeys(key for keys in W.FACT_KEYS.values() for key in keys))
COUNTS = ("acessos_total", *MOBILE_BUCKETS, *MEDIUM_BUCKETS)
SERVICES = {W.FATO_MOVEL: presets.MOBILE, W.FATO_BANDA_LARGA: presets.BROADBAND}


def _counts(columns: list[str]):
    return F.struct(*[(F.col(c) if c in columns else F.lit(None)).cast("int").alias(c) for c in COUNTS])


def record_versions(wh: W.Warehouse, run: Delivery) -> None:
    """Append to the history each fact that a delivery publishes for the first time or with other counts than before.

    Deliveries are recorded in order. One that is recorded already, or that was cut off before
    its rows were written, can be given again.
    """
    for outcome in run.outcomes:
        if outcome.table not in W.FACT_KEYS:
            continue
        known = wh.table(W.FACT_VERSIONS).where(F.col("tabela") == outcome.table)
        if run.number <= (known.agg(F.max("execucao")).first()[0] or 0):
            continue
        offers = offered_rows(wh, outcome, null_safe=True)
        missing = {key: F.lit(None).cast("string") for key in KEYS if key not in offers.columns}
        offers = offers.withColumns(missing) if missing else offers
        # One shuffle brings a key's versions and its offer together; grouping treats NULL keys as equal.
        both = known.select(*KEYS, F.struct("version", _counts(known.columns).alias("counts")).alias("was")).unionByName(
            offers.select(*KEYS, _counts([c for c in offers.columns if c not in missing]).alias("now")), allowMissingColumns=True
        )
        latest = both.groupBy(*KEYS).agg(F.max("was").alias("was"), F.max("now").alias("now"))
        changed = latest.where(F.col("now").isNotNull() & ~F.col("was.counts").eqNullSafe(F.col("now")))
        wh.append(changed.select(
            F.lit(outcome.table).alias("tabela"), *KEYS, (F.coalesce("was.version", F.lit(0)) + 1).alias("version"),
            F.lit(run.number).alias("execucao"), F.lit(run.delivered).cast("date").alias("valid_from"), "now.*",
        ), W.FACT_VERSIONS)


def fact_history(wh: W.Warehouse, runs: list[Delivery]) -> DataFrame:
    """Every published version of each fact with the dates between which it held.

    A delivery that lacks a fact doesn't end its version, since archives may fail to arrive. The last
    version of a fact has no ``valid_to``.
    """
    for run in runs:
        record_versions(wh, run)
    versions = Window.partitionBy("tabela", *KEYS).orderBy("version")
    return wh.table(W.FACT_VERSIONS).select(
        "tabela", *KEYS, "version", "valid_from", F.lead("valid_from").over(versions).alias("valid_to"), *COUNTS
    )


COMPARISON = (
    "delivered date, service string, data_referencia date, rows long, acessos long, prev_rows long, prev_acessos long, change_pct decimal(38,2)"
)


def delivery_comparison(wh: W.Warehouse, runs: list[Delivery]) -> DataFrame:
    """Rows and subscriptions that each delivery of archives publishes per service and month, beside the delivery before.

    Rows count before validation, so a month that isn't one stands under a NULL date. What a delivery
    lacks counts as 0; the first one has nothing before it. Archives and members that could not be read
    add nothing; the loads listed them in the warehouse's table of failed members.
    """
    runs = [run for run in runs if any(outcome.table in SERVICES for outcome in run.outcomes)]
    published = None
    for number, run in enumerate(runs):
        for outcome in run.outcomes:
            if outcome.table not in SERVICES:
                continue
            rows = F.count("*") if outcome.table == W.FATO_MOVEL else F.sum("rows")  # broadband rows are summed already
            sums = read_journal(wh, outcome).groupBy("data_referencia").agg(
                rows.alias("rows"), F.sum("acessos_total").cast("long").alias("acessos")
            ).select(F.lit(number).alias("number"), F.lit(SERVICES[outcome.table]).alias("service"), "data_referencia", "rows", "acessos")
            published = sums if published is None else published.unionByName(sums)
    if published is None:
        return wh.spark.createDataFrame([], COMPARISON)
    later = published.where(F.col("number") < len(runs) - 1).select(
        (F.col("number") + 1).alias("number"), "service", "data_referencia", F.col("rows").alias("prev_rows"), F.col("acessos").alias("prev_acessos")
    )
    sums = published.unionByName(later, allowMissingColumns=True).groupBy("number", "service", "data_referencia").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows", "acessos", "prev_rows", "prev_acessos")]
    )
    dates = F.array(*[F.lit(run.delivered).cast("date") for run in runs])
    before = {c: F.when(F.col("number") > 0, F.col(c)) for c in ("prev_rows", "prev_acessos")}
    return sums.withColumns(before).select(
        F.get(dates, F.col("number")).alias("delivered"), "service", "data_referencia", "rows", "acessos", "prev_rows", "prev_acessos",
        safe_percent(F.col("acessos") - F.col("prev_acessos"), "prev_acessos").alias("change_pct"),
    )
