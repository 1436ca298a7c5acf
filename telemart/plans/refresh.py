"""The monthly refresh and its rerun variants (reload, resume after a stop, batches)."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemart import presets
from telemart.plans import warehouse as W
from telemart.plans.loads import LoadOutcome, load_broadband, load_mobile, load_municipalities

OUTCOME_SCHEMA = (
    "tabela_destino string, offered long, inserted long, skipped long, rejected long, "
    "status string, rows_after long"
)


@dataclass
class RefreshResult:
    """Outcomes of one monthly refresh, in load order."""

    warehouse: W.Warehouse
    outcomes: list[LoadOutcome] = field(default_factory=list)

    def by_table(self) -> dict[str, LoadOutcome]:
        return {o.table: o for o in self.outcomes}

    def summary(self) -> DataFrame:
        """One row per loaded table with counts, status and the table's row count after."""
        rows = [
            (o.table, o.offered, o.inserted, o.skipped, o.rejected, o.status,
             self.warehouse.table(o.table).count())
            for o in self.outcomes
        ]
        return self.warehouse.spark.createDataFrame(rows, OUTCOME_SCHEMA)


def monthly_refresh(
    spark: SparkSession,
    feed: DataFrame,
    mobile_lines: DataFrame,
    broadband_lines: DataFrame,
    location: str,
    years: tuple[int, int] = presets.DEFAULT_YEARS,
    feed_source: str = "localities",
) -> RefreshResult:
    """Initialise the warehouse if needed, then load municipalities, mobile and broadband,
    in that order (the facts' municipality checks need the dimension first).

    A load that fails leaves an outcome with status ``erro`` and its message in the audit table; the
    others still run."""
    wh = W.open_warehouse(spark, location)
    result = RefreshResult(wh)
    loads = {
        W.DIM_MUNICIPIOS: lambda: load_municipalities(spark, feed, wh, source=feed_source),
        W.FATO_MOVEL: lambda: load_mobile(spark, mobile_lines, wh, years),
        W.FATO_BANDA_LARGA: lambda: load_broadband(spark, broadband_lines, wh, years),
    }
    for table, load in loads.items():
        try:
            result.outcomes.append(load())
        except Exception:  # the load has logged it
            result.outcomes.append(LoadOutcome(table, "", "", 0, 0, 0, 0, W.STATUS_ERROR))
    return result


def members_before(lines: DataFrame, stop: int) -> DataFrame:
    """Lines of the members loaded before a stop: member_idx < ``stop`` of the first archive."""
    first = lines.select(F.min("archive")).scalar()
    return lines.where((F.col("archive") == first) & (F.col("member_idx") < stop))


def resume_after_stop(
    spark: SparkSession,
    feed: DataFrame,
    mobile_lines: DataFrame,
    broadband_lines: DataFrame,
    location: str,
    stop: int,
    years: tuple[int, int] = presets.DEFAULT_YEARS,
) -> W.Warehouse:
    """Load the members before ``stop``, stop, then rerun over everything.

    Members load in (archive, member) order, so the first run's rows are exactly the
    earliest candidates of their keys; the rerun skips every stored key (broadband with
    NULL-safe keys), so the result equals one uninterrupted run.
    """
    wh = W.open_warehouse(spark, location)
    load_municipalities(spark, feed, wh)
    load_mobile(spark, members_before(mobile_lines, stop), wh, years)
    load_broadband(spark, members_before(broadband_lines, stop), wh, years, null_safe=True)
    load_mobile(spark, mobile_lines, wh, years)
    load_broadband(spark, broadband_lines, wh, years, null_safe=True)
    return wh


def fact_keys_and_totals(wh: W.Warehouse) -> DataFrame:
    """Both fact tables as (tabela, key columns, acessos_total) rows."""
    movel = wh.table(W.FATO_MOVEL).select(
        F.lit(W.FATO_MOVEL).alias("tabela"), "data_referencia", "id_operadora", "cod_ibge",
        F.lit(None).cast("string").alias("velocidade_contratada"),
        F.lit(None).cast("string").alias("tecnologia"), "acessos_total",
    )
    banda = wh.table(W.FATO_BANDA_LARGA).select(
        F.lit(W.FATO_BANDA_LARGA).alias("tabela"), "data_referencia", "id_operadora", "cod_ibge",
        "velocidade_contratada", "tecnologia", "acessos_total",
    )
    return movel.unionByName(banda)


def incremental_member_load(
    spark: SparkSession,
    feed: DataFrame,
    mobile_lines: DataFrame,
    location: str,
    split: int = 6,
    years: tuple[int, int] = presets.DEFAULT_YEARS,
) -> tuple[W.Warehouse, LoadOutcome]:
    """Load members with member_idx < ``split``, then the rest; return the second outcome.

    The second load inserts only keys the first did not store.
    """
    wh = W.open_warehouse(spark, location)
    load_municipalities(spark, feed, wh)
    load_mobile(spark, mobile_lines.where(F.col("member_idx") < split), wh, years)
    second = load_mobile(spark, mobile_lines.where(F.col("member_idx") >= split), wh, years)
    return wh, second
