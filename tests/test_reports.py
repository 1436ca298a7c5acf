"""Reports and diagnostics on the landed test tables, checked against reference SQL and
brute-force recomputation."""

from __future__ import annotations

import collections
import datetime as dt
import decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from telemart import entrypoints as E
from telemart.functions import month_start_date
from telemart.plans import reference_sql

TABLES = ("localities", "archive_members", "mobile_lines", "broadband_lines")
CHECKED = [
    "member_manifest", "member_failures", "municipality_feed_flatten", "load_municipalities",
    "mobile_staged_rows", "broadband_staged_rows", "broadband_grain_sums", "market_share",
    "technology_mix", "penetration_4g5g", "penetration_4g5g_null_as_zero", "national_operator_share",
    "regional_operator_share", "mobile_generation_mix", "prepaid_postpaid_mix", "penetration_4g5g_by_state",
    "penetration_4g5g_history", "operators_per_municipality", "latest_mobile_snapshot", "state_month_totals",
    "mobile_fact_geography", "broadband_speed_mix", "fiber_share_by_municipality", "broadband_operator_share",
    "broadband_small_providers_share", "broadband_yoy_growth", "technology_mix_national", "capital_municipalities",
]


def norm(v):
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    return v


def bag(rows):
    return collections.Counter(tuple(norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module")
def sf_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def duck(sf_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_reference_sql(spark, sf_dir, duck, name):
    job = getattr(E, name if hasattr(E, name) and name != "load_municipalities" else name + "_job")
    got = bag(tuple(r) for r in job(spark, sf_dir).collect())
    want = bag(duck.execute(reference_sql.ORACLES[name]).fetchall())
    assert got == want


def test_monthly_refresh_reconciles(spark, sf_dir):
    rows = {r.tabela_destino: r for r in E.monthly_refresh(spark, sf_dir).collect()}
    assert set(rows) == {"dim_municipios", "fato_movel", "fato_banda_larga"}
    for r in rows.values():
        assert r.offered == r.inserted + r.skipped + r.rejected
        assert r.inserted == r.rows_after
        assert r.status == ("sucesso" if r.rejected == 0 else "parcial")
    log = E.load_audit_log(spark, sf_dir).collect()
    assert sorted(r.tabela_destino for r in log) == ["dim_municipios", "fato_banda_larga", "fato_movel"]
    assert len({r.id for r in log}) == 3


def test_member_row_counts_reconcile(spark, sf_dir):
    for r in E.member_row_counts(spark, sf_dir).collect():
        if r.service == "movel":
            assert r.staged == r.rejected + r.skipped + r.inserted
    total = E.member_row_counts(spark, sf_dir).where(F.col("service") == "movel").agg(F.sum("inserted")).first()[0]
    assert total == E.load_mobile_job(spark, sf_dir).count()


def test_skipped_duplicates_match_the_summed_load(spark, sf_dir):
    dup = E.mobile_skipped_duplicates(spark, sf_dir)
    summed = E.load_mobile_summed(spark, sf_dir).select(
        "data_referencia", "id_operadora", "cod_ibge", F.col("acessos_total").alias("s")
    )
    j = dup.join(summed, ["data_referencia", "id_operadora", "cod_ibge"])
    assert j.where(F.col("s") != F.col("summed_total")).count() == 0
    assert j.count() == dup.count()


def test_market_leaders_brute_force(spark, sf_dir):
    shares = E.market_share(spark, sf_dir).where(F.col("total_uf") > 0).collect()
    groups = collections.defaultdict(list)
    for r in shares:
        groups[(r.data_referencia, r.sigla_uf)].append((r.nome_operadora, r.acessos))
    want = set()
    for key, ops in groups.items():
        top = max(a for _, a in ops)
        lower = sorted({a for _, a in ops if a < top}, reverse=True)
        margin = top - lower[0] if lower else None
        want |= {(*key, op, a, margin) for op, a in ops if a == top}
    got = {(r.data_referencia, r.sigla_uf, r.nome_operadora, r.acessos, r.lead_margin)
           for r in E.market_leader_by_state(spark, sf_dir).collect()}
    assert got == want


def test_hhi_brute_force(spark, sf_dir):
    shares = E.market_share(spark, sf_dir).where(F.col("total_uf") > 0).collect()
    hhi = collections.defaultdict(float)
    for r in shares:
        hhi[(r.data_referencia, r.sigla_uf)] += (100.0 * r.acessos / r.total_uf) ** 2
    got = {(r.data_referencia, r.sigla_uf): r.hhi for r in E.market_concentration_hhi(spark, sf_dir).collect()}
    assert got.keys() == hhi.keys()
    assert all(abs(got[k] - v) < 1e-6 and 0 <= v <= 10000 for k, v in hhi.items())


def test_top_5g_ranks_brute_force(spark, sf_dir):
    pen = [r for r in E.penetration_4g5g(spark, sf_dir).collect() if r.acessos_5g and r.acessos_5g > 0]
    want = set()
    for r in pen:
        rank = 1 + sum(1 for o in pen if o.sigla_uf == r.sigla_uf and o.acessos_5g > r.acessos_5g)
        if rank <= 10:
            want.add((r.sigla_uf, r.cod_ibge, r.acessos_5g, rank))
    got = {(r.sigla_uf, r.cod_ibge, r.acessos_5g, r.rank) for r in E.top_municipalities_5g(spark, sf_dir).collect()}
    assert got == want


def test_approximate_jobs_within_bounds(spark, sf_dir):
    staged = E._broadband_staged_raw(spark, sf_dir)
    dims = E.load_municipalities_job(spark, sf_dir).select(F.col("cod_ibge").cast("long"), "sigla_uf")
    exact = staged.join(dims, "cod_ibge").withColumn(
        "data_referencia", month_start_date("ano", "mes")
    ).groupBy("data_referencia", "sigla_uf").agg(
        F.count_distinct("empresa").alias("exact")
    )
    approx = E.approx_distinct_companies(spark, sf_dir)
    pairs = exact.join(approx, ["data_referencia", "sigla_uf"]).collect()
    assert pairs
    assert all(abs(r.companies - r.exact) <= 0.15 * r.exact for r in pairs)
    assert sum(abs(r.companies - r.exact) <= 0.05 * r.exact for r in pairs) >= 0.95 * len(pairs)
    totals = E.load_mobile_job(spark, sf_dir).groupBy("data_referencia", "cod_ibge").agg(F.sum("acessos_total").alias("t"))
    by_month = collections.defaultdict(list)
    for r in totals.collect():
        by_month[r.data_referencia].append(r.t)
    for r in E.approx_municipality_total_quantiles(spark, sf_dir).collect():
        values = sorted(by_month[r.data_referencia])
        n = len(values)
        assert r.municipalities == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i for i, v in enumerate(values, 1) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("name, sql", [
    ("load_mobile_job", "MOBILE_FACTS"),
    ("reload_mobile", "MOBILE_FACTS"),
    ("load_broadband_job", "BROADBAND_FACTS"),
    ("load_broadband_null_safe", "BROADBAND_FACTS_NULL_SAFE"),
    ("reload_broadband", "BROADBAND_FACTS_RELOADED"),
])
def test_loaded_facts_match_reference_sql_without_ids(spark, sf_dir, duck, name, sql):
    facts = getattr(E, name)(spark, sf_dir)
    assert facts.select("id").distinct().count() == facts.count()
    got = bag(tuple(r) for r in facts.drop("id", "inserido_em").collect())
    want = bag(duck.execute(getattr(reference_sql, sql)).fetchall())
    assert got == want
