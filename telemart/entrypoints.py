"""Entry points: each job takes a Spark session and the folder of landed tables.

The folder holds one Parquet table per input: ``localities`` (municipality feed),
``archive_members`` (archive listings), ``mobile_lines`` and ``broadband_lines`` (CSV
members, one row per line); raw downloads lie in ``source_files``. Jobs that need a warehouse build one under the session's
shared checkpoint folder (``spark.checkpoint.dir``). The reports share one warehouse per
source folder and Spark application: the monthly refresh runs once and every report
reads its tables. Load variants (summed, NULL-safe, reruns, resumes, batches, backfills)
each build their own warehouse.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemart import presets
from telemart.functions.parsing import month_start_date
from telemart.plans import deliveries as V
from telemart.plans import diagnostics as D
from telemart.plans import history as H
from telemart.plans import panels as P
from telemart.plans import providers
from telemart.plans import reports as R
from telemart.plans import series as S
from telemart.plans import warehouse as W
from telemart.plans.loads import LoadOutcome, journal_lines, load_broadband, load_mobile, load_municipalities
from telemart.plans.refresh import (
    RefreshResult,
    fact_keys_and_totals,
    incremental_member_load as _incremental,
    monthly_refresh as _monthly_refresh,
    resume_after_stop as _resume,
)
from telemart.plans.staging import (
    BROADBAND_STAGED_COLUMNS,
    MOBILE_STAGED_COLUMNS,
    broadband_staged_rows as _broadband_staged,
    mobile_staged_lines,
    mobile_staged_rows as _mobile_staged,
    service_layouts,
)
from telemart.session import folder_state, scratch_path
from telemart.sources.archives import land_archives
from telemart.sources.feed import flatten_feed
from telemart.sources.manifest import member_manifest as _member_manifest

MOBILE_FACT_OUT = (
    "id", "ano", "mes", "data_referencia", "id_operadora", "cod_ibge", "acessos_total",
    "acessos_prepago", "acessos_pospago", "acessos_2g", "acessos_3g", "acessos_4g", "acessos_5g",
    "inserido_em", "fonte_arquivo",
)
BROADBAND_FACT_OUT = (
    "id", "ano", "mes", "data_referencia", "id_operadora", "cod_ibge", "acessos_total",
    "velocidade_contratada", "tecnologia", "acessos_fibra", "acessos_cabo", "acessos_xdsl",
    "acessos_radio", "acessos_satelite", "inserido_em", "fonte_arquivo",
)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def _lines(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {
        presets.MOBILE: read_table(spark, source_dir, "mobile_lines"),
        presets.BROADBAND: read_table(spark, source_dir, "broadband_lines"),
    }


def new_warehouse_location(spark: SparkSession, purpose: str) -> str:
    return scratch_path(spark, "warehouses", purpose)


# --------------------------------------------------------------------------- shared state

@dataclass
class LoadedWarehouse:
    """A warehouse after one monthly refresh of the tables in ``source_dir``."""

    refresh: RefreshResult
    source_dir: str

    @property
    def layouts(self) -> dict[str, DataFrame]:
        """Layouts with statistics, which take a pass over all lines: only diagnostics ask for them."""
        return layouts_for(self.wh.spark, self.source_dir)

    @property
    def wh(self) -> W.Warehouse:
        return self.refresh.warehouse

    def outcome(self, table: str) -> LoadOutcome:
        return self.refresh.by_table()[table]


_LOADED: dict[tuple, LoadedWarehouse] = {}
_LAYOUTS: dict[tuple, DataFrame] = {}
_LOCK = threading.Lock()


def _key(spark: SparkSession, source_dir: str) -> tuple:
    """The application and the state of the source tables: newly landed files make a new key."""
    tables = ("localities", "mobile_lines", "broadband_lines")
    states = (folder_state(spark, f"{source_dir.rstrip('/')}/{name}.parquet") for name in tables)
    return spark.sparkContext.applicationId, source_dir.rstrip("/"), *states


def layouts_for(spark: SparkSession, source_dir: str, years: tuple[int, int] = presets.DEFAULT_YEARS) -> dict[str, DataFrame]:
    """Member layouts of both services (checkpointed once per source folder)."""
    lines = _lines(spark, source_dir)
    out = {}
    for service, df in lines.items():
        key = (*_key(spark, source_dir), service, years)
        if key not in _LAYOUTS:
            _LAYOUTS[key] = service_layouts(df, service, years)
        out[service] = _LAYOUTS[key]
    return out


def loaded_warehouse(spark: SparkSession, source_dir: str) -> LoadedWarehouse:
    """The warehouse after one monthly refresh of ``source_dir`` (built once per app)."""
    key = _key(spark, source_dir)
    with _LOCK:
        if key not in _LOADED:
            lines = _lines(spark, source_dir)
            result = _monthly_refresh(
                spark, read_table(spark, source_dir, "localities"), lines[presets.MOBILE],
                lines[presets.BROADBAND], new_warehouse_location(spark, "refresh"),
            )
            _LOADED[key] = LoadedWarehouse(result, source_dir)
        return _LOADED[key]


def _fresh(spark: SparkSession, purpose: str) -> W.Warehouse:
    return W.open_warehouse(spark, new_warehouse_location(spark, purpose))


def _mobile_facts(wh: W.Warehouse) -> DataFrame:
    return wh.table(W.FATO_MOVEL).select(*MOBILE_FACT_OUT)


def _broadband_facts(wh: W.Warehouse) -> DataFrame:
    return wh.table(W.FATO_BANDA_LARGA).select(*BROADBAND_FACT_OUT)


def _without_ids(df: DataFrame) -> DataFrame:
    return df.drop("id", "inserido_em")


# --------------------------------------------------------------------------- sources and staging

def member_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which archive members the loads read, by name and the 2020-2025 window."""
    return _member_manifest(read_table(spark, source_dir, "archive_members"))


def csv_member_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every CSV member's data lines as named cells."""
    return D.csv_member_scan(_lines(spark, source_dir), layouts_for(spark, source_dir))


def member_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each CSV member's normalised header and the canonical column of every name."""
    return D.member_headers(layouts_for(spark, source_dir))


def member_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read members that give no rows, and why."""
    return D.member_failures(layouts_for(spark, source_dir))


def municipality_feed_flatten(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feed flattened to code, name, resolved state and capital flag."""
    flat = flatten_feed(read_table(spark, source_dir, "localities"))
    return flat.select("cod_ibge", "nome_municipio", "sigla_uf", "capital").distinct()


def company_operator_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw company string with its operator and surrogate id."""
    return D.company_operator_map(_lines(spark, source_dir), layouts_for(spark, source_dir))


def count_parse_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How every distinct raw count, year, month and code parses."""
    return D.count_parse_audit(_lines(spark, source_dir), layouts_for(spark, source_dir))


def member_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per read member and canonical column: cells, NULLs, junk and out-of-range values."""
    return D.member_quality_profile(_lines(spark, source_dir), layouts_for(spark, source_dir))


def mobile_staged_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed monthly mobile rows before validation."""
    lay = layouts_for(spark, source_dir)[presets.MOBILE]
    return _mobile_staged(_lines(spark, source_dir)[presets.MOBILE], layouts=lay).select(*MOBILE_STAGED_COLUMNS)


def broadband_staged_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed broadband rows before grain sums and validation."""
    lay = layouts_for(spark, source_dir)[presets.BROADBAND]
    return _broadband_staged(_lines(spark, source_dir)[presets.BROADBAND], layouts=lay).select(*BROADBAND_STAGED_COLUMNS)


def _broadband_staged_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = layouts_for(spark, source_dir)[presets.BROADBAND]
    return _broadband_staged(_lines(spark, source_dir)[presets.BROADBAND], layouts=lay, keep_raw=True)


def technology_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw technology labels with their fact form and bucket hits."""
    return D.technology_labels(_broadband_staged_raw(spark, source_dir))


def broadband_grain_sums(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-member broadband sums at the fact grain."""
    from telemart.plans.loads import broadband_grain_rows

    lay = layouts_for(spark, source_dir)[presets.BROADBAND]
    g = broadband_grain_rows(_lines(spark, source_dir)[presets.BROADBAND], presets.DEFAULT_YEARS, lay)
    return g.select(
        "archive", "member_idx", "ano", "mes", "data_referencia", "operator", "cod_ibge", "tecnologia",
        "velocidade_contratada", "acessos_total", "acessos_fibra", "acessos_cabo", "acessos_xdsl",
        "acessos_radio", "acessos_satelite", "rows",
    )


def duplicate_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data lines repeated verbatim within or across members of a service."""
    return D.duplicate_line_report(_lines(spark, source_dir), layouts_for(spark, source_dir))


def late_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Broadband rows older than the year their member names."""
    return D.late_rows_report(_broadband_staged_raw(spark, source_dir)).select(
        "archive", "member_idx", "member_year", "ano", "rows", "acessos"
    )


def municipality_resolution_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each feed entry's state resolved and what the load does with it."""
    states = spark.createDataFrame([(s,) for s, _, _ in presets.STATE_SEED], "sigla_uf string")
    return D.municipality_resolution_report(read_table(spark, source_dir, "localities"), states)


# --------------------------------------------------------------------------- loads

def load_municipalities_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """dim_municipios after one load into an empty warehouse."""
    return _with_municipalities(spark, source_dir, "municipalities").table(W.DIM_MUNICIPIOS)


def load_mobile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """fato_movel after municipalities and one mobile load (first row per key)."""
    return _mobile_facts(loaded_warehouse(spark, source_dir).wh)


def load_broadband_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """fato_banda_larga after municipalities and one broadband load."""
    return _broadband_facts(loaded_warehouse(spark, source_dir).wh)


def monthly_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-table outcomes of the monthly refresh on an empty warehouse."""
    return loaded_warehouse(spark, source_dir).refresh.summary()


def load_audit_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit table after the monthly refresh."""
    log = loaded_warehouse(spark, source_dir).wh.table(W.ETL_LOG)
    return log.withColumns({c: F.col(c).cast("int") for c in ("linhas_inseridas", "linhas_ignoradas", "linhas_erro")})


def _with_municipalities(spark: SparkSession, source_dir: str, purpose: str) -> W.Warehouse:
    wh = _fresh(spark, purpose)
    load_municipalities(spark, read_table(spark, source_dir, "localities"), wh)
    return wh


_MOBILE: dict[tuple, tuple[W.Warehouse, LoadOutcome]] = {}


def _mobile_load(spark: SparkSession, source_dir: str) -> tuple[W.Warehouse, LoadOutcome]:
    """A warehouse with the mobile load and what that did, without waiting for the broadband load.

    It is the shared warehouse if that is loaded already.
    """
    key = _key(spark, source_dir)
    with _LOCK:
        if key in _LOADED:
            return _LOADED[key].wh, _LOADED[key].outcome(W.FATO_MOVEL)
        if key not in _MOBILE:
            wh = _with_municipalities(spark, source_dir, "mobile")
            _MOBILE[key] = wh, load_mobile(spark, _lines(spark, source_dir)[presets.MOBILE], wh)
        return _MOBILE[key]


_SUMMED: dict[tuple, W.Warehouse] = {}


def _summed_warehouse(spark: SparkSession, source_dir: str) -> W.Warehouse:
    key = _key(spark, source_dir)
    if key not in _SUMMED:
        wh = _with_municipalities(spark, source_dir, "summed")
        load_mobile(spark, _lines(spark, source_dir)[presets.MOBILE], wh, on_duplicate="sum")
        _SUMMED[key] = wh
    return _SUMMED[key]


def load_mobile_summed(spark: SparkSession, source_dir: str) -> DataFrame:
    """fato_movel when every valid row of a key is summed instead of keeping the first."""
    return _mobile_facts(_summed_warehouse(spark, source_dir))


def load_broadband_null_safe(spark: SparkSession, source_dir: str) -> DataFrame:
    """fato_banda_larga when NULL key parts compare equal (each key stored once)."""
    wh = _with_municipalities(spark, source_dir, "null_safe")
    load_broadband(spark, _lines(spark, source_dir)[presets.BROADBAND], wh, null_safe=True)
    return _broadband_facts(wh)


def reload_mobile(spark: SparkSession, source_dir: str) -> DataFrame:
    """fato_movel after two identical mobile loads (the second adds nothing)."""
    wh = _with_municipalities(spark, source_dir, "reload_mobile")
    lines = _lines(spark, source_dir)[presets.MOBILE]
    load_mobile(spark, lines, wh)
    load_mobile(spark, lines, wh)
    return _mobile_facts(wh)


def reload_broadband(spark: SparkSession, source_dir: str) -> DataFrame:
    """fato_banda_larga after two default loads (NULL-part keys are stored again)."""
    wh = _with_municipalities(spark, source_dir, "reload_broadband")
    lines = _lines(spark, source_dir)[presets.BROADBAND]
    load_broadband(spark, lines, wh)
    load_broadband(spark, lines, wh)
    return _broadband_facts(wh)


def resume_after_stop(spark: SparkSession, source_dir: str, stop: int = 6) -> DataFrame:
    """Both fact tables after a load stopped at member ``stop`` and a full rerun."""
    lines = _lines(spark, source_dir)
    wh = _resume(
        spark, read_table(spark, source_dir, "localities"), lines[presets.MOBILE], lines[presets.BROADBAND],
        new_warehouse_location(spark, "resume"), stop,
    )
    return fact_keys_and_totals(wh)


def incremental_member_load(spark: SparkSession, source_dir: str, split: int = 6) -> DataFrame:
    """Rows the second of two member batches inserted."""
    wh, second = _incremental(
        spark, read_table(spark, source_dir, "localities"), _lines(spark, source_dir)[presets.MOBILE],
        new_warehouse_location(spark, "incremental"), split,
    )
    rows = wh.table(W.FATO_MOVEL).where(F.col("id").between(second.first_id, second.last_id))
    return _without_ids(rows.select(*MOBILE_FACT_OUT))


def backfill_window_load(spark: SparkSession, source_dir: str, years: tuple[int, int] = (2019, 2026)) -> DataFrame:
    """fato_movel loaded with an overridden year window (default: backfill 2019-2026)."""
    wh = _with_municipalities(spark, source_dir, "backfill")
    load_mobile(spark, _lines(spark, source_dir)[presets.MOBILE], wh, years)
    return _without_ids(_mobile_facts(wh))


# --------------------------------------------------------------------------- load diagnostics

def mobile_rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mobile rows refused by validation, with every reason."""
    lw = loaded_warehouse(spark, source_dir)
    run = lw.outcome(W.FATO_MOVEL).run_id
    return lw.wh.table(W.QUARANTINE_MOVEL).where(F.col("run_id") == run).select(
        "archive", "member_idx", "line_no", "period_pos", "cod_ibge", "mes", "acessos_total", "reasons"
    )


def broadband_rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Broadband grain rows refused by validation, with reasons."""
    lw = loaded_warehouse(spark, source_dir)
    run = lw.outcome(W.FATO_BANDA_LARGA).run_id
    return lw.wh.table(W.QUARANTINE_BANDA_LARGA).where(F.col("run_id") == run).select(
        "archive", "member_idx", "data_referencia", "operator", "cod_ibge", "tecnologia",
        "velocidade_contratada", "acessos_total", "reasons",
    )


def quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected rows of both fact loads per member and reason."""
    lw = loaded_warehouse(spark, source_dir)
    parts = [
        P.quarantine_summary(
            lw.wh.table(quarantine).where(F.col("run_id") == lw.outcome(table).run_id), table,
            lw.layouts[service].select("archive", "member_idx", "member"),
        )
        for service, table, quarantine in (
            (presets.MOBILE, W.FATO_MOVEL, W.QUARANTINE_MOVEL),
            (presets.BROADBAND, W.FATO_BANDA_LARGA, W.QUARANTINE_BANDA_LARGA),
        )
    ]
    return parts[0].unionByName(parts[1])


def mobile_skipped_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mobile keys with several valid rows: offered, skipped, kept and summed totals."""
    return D.mobile_skipped_duplicates(*_mobile_load(spark, source_dir))


def orphan_fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged rows whose municipality code the dimension does not know."""
    mobile = mobile_staged_lines(_lines(spark, source_dir)[presets.MOBILE], layouts=layouts_for(spark, source_dir)[presets.MOBILE])
    return D.orphan_fact_rows(mobile, broadband_staged_rows(spark, source_dir), _with_municipalities(spark, source_dir, "orphans"))


def member_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per read member: data lines, staged rows, rejected, skipped and inserted."""
    lw = loaded_warehouse(spark, source_dir)
    journals = {
        presets.MOBILE: D.mobile_journal(lw.wh, lw.outcome(W.FATO_MOVEL)),
        presets.BROADBAND: D.broadband_journal(lw.wh, lw.outcome(W.FATO_BANDA_LARGA)),
    }
    staged = {
        presets.MOBILE: mobile_staged_rows(spark, source_dir),
        presets.BROADBAND: broadband_staged_rows(spark, source_dir),
    }
    return D.member_row_counts(lw.wh, lw.layouts, staged, journals)


def approx_distinct_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct raw broadband company names per month and state."""
    return D.approx_distinct_companies(_broadband_staged_raw(spark, source_dir), _with_municipalities(spark, source_dir, "companies"))


# --------------------------------------------------------------------------- reports

def _wh(spark: SparkSession, source_dir: str) -> W.Warehouse:
    return loaded_warehouse(spark, source_dir).wh


def market_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mobile market share per month, state and operator."""
    return R.market_share(_wh(spark, source_dir))


def market_share_summed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Market share over facts loaded with summed duplicates."""
    return R.market_share(_summed_warehouse(spark, source_dir))


def technology_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Broadband subscriptions per month, state and technology."""
    return R.technology_mix(_wh(spark, source_dir))


def penetration_4g5g(spark: SparkSession, source_dir: str) -> DataFrame:
    """4G+5G share per municipality in the latest month."""
    return R.penetration_4g5g(_wh(spark, source_dir))


def penetration_4g5g_null_as_zero(spark: SparkSession, source_dir: str) -> DataFrame:
    """4G+5G share per municipality, a missing 4G or 5G sum counted as zero."""
    return R.penetration_4g5g(_wh(spark, source_dir), null_as_zero=True)


def national_operator_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.national_operator_share(_wh(spark, source_dir)).select(
        "data_referencia", "nome_operadora", "acessos", "total", "share_pct")


def regional_operator_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.regional_operator_share(_wh(spark, source_dir)).select(
        "data_referencia", "nome_regiao", "nome_operadora", "acessos", "total_regiao", "share_pct")


def market_concentration_hhi(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.market_concentration_hhi(_wh(spark, source_dir)).select(
        "data_referencia", "sigla_uf", "hhi", "operators", "leader_share")


def market_leader_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.market_leader_by_state(_wh(spark, source_dir))


def operator_share_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.operator_share_change(_wh(spark, source_dir)).select(
        "data_referencia", "sigla_uf", "nome_operadora", "market_share_pct", "prev_share_pct", "change_pp")


def mobile_generation_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.mobile_generation_mix(_wh(spark, source_dir))


def prepaid_postpaid_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.prepaid_postpaid_mix(_wh(spark, source_dir)).select(
        "data_referencia", "sigla_uf", "nome_operadora", "acessos", "prepago", "pospago", "prepaid_pct")


def penetration_4g5g_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.penetration_4g5g_by_state(_wh(spark, source_dir)).select(
        "sigla_uf", "nome_regiao", "data_referencia", "acessos_total", "acessos_4g", "acessos_5g", "pct_4g5g")


def penetration_4g5g_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.penetration_4g5g_history(_wh(spark, source_dir)).select(
        "cod_ibge", "data_referencia", "sigla_uf", "acessos_total", "acessos_4g", "acessos_5g", "pct_4g5g")


def operators_per_municipality(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.operators_per_municipality(_wh(spark, source_dir)).select("cod_ibge", "sigla_uf", "operators", "acessos")


def broadband_speed_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.broadband_speed_mix(_wh(spark, source_dir)).select(
        "data_referencia", "sigla_uf", "velocidade_contratada", "acessos", "share_pct")


def fiber_share_by_municipality(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.fiber_share_by_municipality(_wh(spark, source_dir)).select(
        "cod_ibge", "sigla_uf", "data_referencia", "acessos", "acessos_fibra", "fiber_pct")


def broadband_operator_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.broadband_operator_share(_wh(spark, source_dir)).select(
        "data_referencia", "sigla_uf", "nome_operadora", "acessos", "total_uf", "share_pct")


def technology_mix_national(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.technology_mix_national(_wh(spark, source_dir))


def state_service_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.state_service_summary(_wh(spark, source_dir))


def broadband_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.broadband_yoy_growth(_wh(spark, source_dir)).select(
        "data_referencia", "sigla_uf", "acessos", "prev_year_acessos", "growth_pct")


def municipality_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.municipality_coverage_gaps(_wh(spark, source_dir))


def operator_footprint(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.operator_footprint(_wh(spark, source_dir))


def top_municipalities_5g(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_municipalities_5g(_wh(spark, source_dir))


def broadband_small_providers_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.broadband_small_providers_share(_wh(spark, source_dir)).select(
        "data_referencia", "sigla_uf", "outras", "total", "outras_pct")


def latest_mobile_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.latest_mobile_snapshot(_wh(spark, source_dir))


def state_month_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.state_month_totals(_wh(spark, source_dir)).select(
        "data_referencia", "sigla_uf", "id_operadora", "operator_total", "state_total")


def mobile_fact_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.mobile_fact_geography(_wh(spark, source_dir))


def capital_municipalities(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.capital_municipalities(_wh(spark, source_dir))


def approx_municipality_total_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.approx_municipality_total_quantiles(_wh(spark, source_dir))


def municipality_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mobile and broadband totals per municipality and month, without gaps."""
    return P.municipality_panel(_wh(spark, source_dir))


def rollout_5g(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many municipalities of each state 5G has reached, month by month."""
    return P.rollout_5g(_wh(spark, source_dir))


def suspect_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored subscription counts that break with the months around them."""
    return S.suspect_counts(_wh(spark, source_dir))


def subscription_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each state's subscriptions in the next six months, and the same forecast of the last six."""
    return S.subscription_forecast(_wh(spark, source_dir))


def provider_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    """The companies behind the operators of each service, with their size, reach and months of service."""
    lw = loaded_warehouse(spark, source_dir)
    broadband = _broadband_staged_raw(spark, source_dir).withColumn("data_referencia", month_start_date("ano", "mes"))
    mobile = lw.outcome(W.FATO_MOVEL)
    return providers.provider_directory(journal_lines(lw.wh, mobile), mobile.offered, broadband, lw.wh)


# --------------------------------------------------------------------------- deliveries of raw files

_DELIVERED: dict[tuple, tuple[W.Warehouse, list[V.Delivery]]] = {}


def delivered_warehouse(spark: SparkSession, source_dir: str) -> tuple[W.Warehouse, list[V.Delivery]]:
    """A warehouse that all deliveries in ``source_files`` were loaded into, in order (built once per app)."""
    state = folder_state(spark, f"{source_dir.rstrip('/')}/source_files.parquet")
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"), state)
    with _LOCK:
        if key not in _DELIVERED:
            wh = _fresh(spark, "deliveries")
            _DELIVERED[key] = wh, V.load_deliveries(spark, read_table(spark, source_dir, "source_files"), wh)
        return _DELIVERED[key]


def member_extraction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every line of every member of the raw archives, and which members and archives can't be read."""
    files = read_table(spark, source_dir, "source_files")
    return land_archives(files, scratch_path(spark, "landed")).drop("modified")


def load_feed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The municipality dimension after loading the feeds of all deliveries, in order."""
    files = read_table(spark, source_dir, "source_files")
    wh = _fresh(spark, "feeds")
    for row in files.select("delivered").distinct().orderBy("delivered").collect():  # one a month
        V.load_feeds(spark, files.where(F.col("delivered").eqNullSafe(F.lit(row.delivered))), wh)
    return wh.table(W.DIM_MUNICIPIOS)


def delivery_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both fact tables after loading every delivery of raw files into one warehouse."""
    wh, _ = delivered_warehouse(spark, source_dir)
    columns = [
        "tabela", "ano", "mes", "data_referencia", "id_operadora", "cod_ibge", "velocidade_contratada", "tecnologia", "acessos_total",
        "acessos_prepago", "acessos_pospago", "acessos_2g", "acessos_3g", "acessos_4g", "acessos_5g", "acessos_fibra", "acessos_cabo",
        "acessos_xdsl", "acessos_radio", "acessos_satelite", "fonte_arquivo",
    ]
    mobile, broadband = (wh.table(name).withColumn("tabela", F.lit(name)) for name in (W.FATO_MOVEL, W.FATO_BANDA_LARGA))
    return mobile.unionByName(broadband, allowMissingColumns=True).select(columns)


def etl_log_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit rows of every delivery's loads, with run numbers and id ranges."""
    return V.log_history(delivered_warehouse(spark, source_dir)[0])


def fact_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored facts that a later delivery restates."""
    return V.fact_revisions(*delivered_warehouse(spark, source_dir))


def municipality_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What changed from each municipality feed to the next."""
    return V.municipality_changes(read_table(spark, source_dir, "source_files"))


def fact_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every published value of each fact with the dates between which it held."""
    return H.fact_history(*delivered_warehouse(spark, source_dir))


def delivery_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each delivery publishes per service and month, compared with the delivery before."""
    return H.delivery_comparison(*delivered_warehouse(spark, source_dir))
