"""Loads: the golden mobile and broadband cases, the documented decisions and invariants."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from telemart.plans import loads
from telemart.plans import reports as R
from telemart.plans import warehouse as W
from telemart.plans.loads import load_broadband, load_mobile, load_municipalities
from telemart.plans.refresh import resume_after_stop

from .builders import (
    BROADBAND_ARCHIVE,
    GOLDEN_BROADBAND,
    GOLDEN_FEED,
    GOLDEN_MOBILE,
    MOBILE_ARCHIVE,
    feed,
    line_table,
    warehouse_with_municipalities,
)

JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def mobile_lines(spark, text=GOLDEN_MOBILE, name="Movel_2024_Colunas.csv"):
    return line_table(spark, MOBILE_ARCHIVE, [(name, text)])


def broadband_lines(spark, members=None):
    return line_table(spark, BROADBAND_ARCHIVE, members or [("Fixa_2024.csv", GOLDEN_BROADBAND)])


def shares(wh):
    return {
        (r.data_referencia, r.sigla_uf, r.nome_operadora): (r.acessos, r.total_uf, r.market_share_pct)
        for r in R.market_share(wh).collect()
    }


def test_municipality_load_and_audit(spark, scratch):
    entries = GOLDEN_FEED + [
        (3550308, "São Paulo", "SP", "SP"),
        (9000005, "x" * 101, "SP", "SP"),
        (9000006, "Minúsculo", "sp", "-"),
    ]
    wh = W.open_warehouse(spark, scratch)
    out = load_municipalities(spark, feed(spark, entries), wh)
    assert (out.offered, out.inserted, out.skipped, out.rejected, out.status) == (7, 4, 1, 2, "parcial")
    stored = {r.cod_ibge: (r.sigla_uf, r.capital) for r in wh.table(W.DIM_MUNICIPIOS).collect()}
    assert stored == {3550308: ("SP", True), 3509502: ("SP", False), 3304557: ("RJ", True), 9000001: ("MT", False)}
    reasons = {r.cod_ibge: r.reasons for r in wh.table(W.QUARANTINE_MUNICIPIOS).collect()}
    assert reasons == {9000005: ["nome_municipio_length"], 9000006: ["sigla_uf_unknown"]}
    again = load_municipalities(spark, feed(spark, entries), wh)
    assert (again.inserted, again.skipped, again.rejected) == (0, 5, 2)
    log = wh.table(W.ETL_LOG).orderBy("id").collect()
    assert [(r.linhas_inseridas, r.linhas_ignoradas, r.linhas_erro) for r in log] == [(4, 1, 2), (0, 5, 2)]
    assert all(r.data_referencia is None and r.mensagem_erro is None for r in log)


def test_mobile_golden_first_row_wins(spark, scratch):
    wh = warehouse_with_municipalities(spark, scratch)
    out = load_mobile(spark, mobile_lines(spark), wh)
    # 18 unpivoted, 12 in the window, 10 with a code; 8 keys stored, 2 skipped.
    assert (out.offered, out.inserted, out.skipped, out.rejected, out.status) == (10, 8, 2, 0, "sucesso")
    assert wh.table(W.FATO_MOVEL).count() == 8
    got = shares(wh)
    assert got == {
        (JAN, "SP", "Claro"): (100, 400, Decimal("25.00")),
        (JAN, "SP", "Vivo"): (200, 400, Decimal("50.00")),
        (JAN, "SP", "TIM"): (100, 400, Decimal("25.00")),
        (JAN, "RJ", "Outras"): (0, 0, None),
        (FEB, "SP", "Claro"): (120, 300, Decimal("40.00")),
        (FEB, "SP", "Vivo"): (180, 300, Decimal("60.00")),
        (FEB, "SP", "TIM"): (0, 300, Decimal("0.00")),
        (FEB, "RJ", "Outras"): (30, 30, Decimal("100.00")),
    }
    # A second load stores nothing and logs only skips.
    again = load_mobile(spark, mobile_lines(spark), wh)
    assert (again.inserted, again.skipped, again.rejected) == (0, 10, 0)
    assert wh.table(W.FATO_MOVEL).count() == 8


def test_mobile_golden_summed(spark, scratch):
    wh = warehouse_with_municipalities(spark, scratch)
    out = load_mobile(spark, mobile_lines(spark), wh, on_duplicate="sum")
    assert out.skipped == 0
    pct = {k: v[2] for k, v in shares(wh).items()}
    assert pct[(JAN, "SP", "Claro")] == Decimal("33.33")
    assert pct[(JAN, "SP", "Vivo")] == Decimal("44.44")
    assert pct[(JAN, "SP", "TIM")] == Decimal("22.22")
    assert pct[(FEB, "SP", "Claro")] == Decimal("50.00")
    assert pct[(FEB, "RJ", "Outras")] == Decimal("100.00")


def test_summed_shares_do_not_depend_on_how_lines_are_dealt_out(spark, scratch, monkeypatch):
    members = [("Movel_2024_Colunas.csv", GOLDEN_MOBILE), ("Movel_2025_Colunas.csv", GOLDEN_MOBILE)]
    lines = line_table(spark, MOBILE_ARCHIVE, members)
    found = []
    for months in (loads.MONTHS_PER_TASK, 1):
        monkeypatch.setattr(loads, "MONTHS_PER_TASK", months)
        wh = warehouse_with_municipalities(spark, f"{scratch}/{months}")
        load_mobile(spark, lines, wh, on_duplicate="sum")
        found.append((shares(wh), {r.fonte_arquivo for r in wh.table(W.FATO_MOVEL).collect()}))
    assert found[0] == found[1]
    assert found[0][0][(JAN, "SP", "Claro")][2] == Decimal("33.33")
    assert found[0][1] == {"Movel_2024_Colunas.csv"}


def test_penetration_golden_and_null_as_zero(spark, scratch):
    wh = warehouse_with_municipalities(spark, scratch)
    load_mobile(spark, mobile_lines(spark), wh)
    plain = {r.cod_ibge: (r.acessos_total, r.acessos_4g, r.acessos_5g, r.pct_4g5g) for r in R.penetration_4g5g(wh).collect()}
    assert plain == {
        3550308: (300, 120, 180, Decimal("100.00")),
        3509502: (0, None, None, None),
        3304557: (30, 30, None, None),
    }
    zero = {r.cod_ibge: r.pct_4g5g for r in R.penetration_4g5g(wh, null_as_zero=True).collect()}
    assert zero == {3550308: Decimal("100.00"), 3509502: None, 3304557: Decimal("100.00")}
    assert {r.data_referencia for r in R.penetration_4g5g(wh).collect()} == {FEB}


def test_broadband_golden_and_reruns(spark, scratch):
    wh = warehouse_with_municipalities(spark, scratch + "/a")
    out = load_broadband(spark, broadband_lines(spark), wh)
    assert (out.inserted, out.rejected) == (5, 0)
    facts = {
        (r.id_operadora, r.cod_ibge, r.tecnologia, r.velocidade_contratada):
        (r.acessos_total, r.acessos_fibra, r.acessos_cabo, r.acessos_xdsl, r.acessos_radio, r.acessos_satelite)
        for r in wh.table(W.FATO_BANDA_LARGA).collect()
    }
    assert facts == {
        (1, 3550308, "Hfc", "> 34Mbps"): (15, 0, 15, 0, 0, 0),
        (2, 3550308, "Ftth", "> 34Mbps"): (40, 40, 0, 0, 0, 0),
        (4, 3509502, "Wi-Fi", None): (3, 0, 0, 0, 3, 0),
        (5, 3304557, "Cabo De Fibra", "> 34Mbps"): (2, 2, 2, 0, 0, 0),
        (6, 3304557, None, None): (4, 0, 0, 0, 0, 0),
    }
    mix = {(r.sigla_uf, r.tecnologia): r.acessos for r in R.technology_mix(wh).collect()}
    assert mix == {("SP", "Hfc"): 15, ("SP", "Ftth"): 40, ("SP", "Wi-Fi"): 3, ("RJ", "Cabo De Fibra"): 2, ("RJ", None): 4}
    # Default keys: rows with a NULL speed or technology are stored again (D3).
    load_broadband(spark, broadband_lines(spark), wh)
    assert wh.table(W.FATO_BANDA_LARGA).count() == 7
    # NULL-safe keys: a rerun adds nothing.
    safe = warehouse_with_municipalities(spark, scratch + "/b")
    load_broadband(spark, broadband_lines(spark), safe, null_safe=True)
    second = load_broadband(spark, broadband_lines(spark), safe, null_safe=True)
    assert (second.inserted, safe.table(W.FATO_BANDA_LARGA).count()) == (0, 5)


def test_broadband_sums_within_member_and_skips_later_members(spark, scratch):
    header = "Ano;Mes;Empresa;Cod Municipio IBGE;Tecnologia;Velocidade;Acessos"
    members = [
        ("Fixa_2024.csv", "\n".join([header, "2024;1;Vivo;3550308;FTTH;a;10", "2024;1;Vivo;3550308;FTTH;a;5"])),
        ("Fixa_2024_Retificado.csv", "\n".join([header, "2024;1;Vivo;3550308;FTTH;a;99", "2024;2;Vivo;3550308;FTTH;a;7"])),
    ]
    wh = warehouse_with_municipalities(spark, scratch)
    out = load_broadband(spark, broadband_lines(spark, members), wh)
    got = {(r.data_referencia, r.acessos_total, r.fonte_arquivo) for r in wh.table(W.FATO_BANDA_LARGA).collect()}
    assert got == {(JAN, 15, BROADBAND_ARCHIVE), (FEB, 7, BROADBAND_ARCHIVE)}
    assert (out.offered, out.inserted, out.skipped) == (3, 2, 1)


def test_faults_are_rejected_with_reasons(spark, scratch):
    header = "Ano;Mes;Empresa;Cod Municipio IBGE;Tecnologia;Velocidade;Acessos"
    member = "\n".join([
        header,
        "2024;13;Vivo;3550308;FTTH;a;1",
        "2024;1;Vivo;1234567;FTTH;a;1",
        "2024;1;Vivo;3550308;FTTH;" + "v" * 21 + ";1",
        "2024;1;Vivo;3550308;FTTH;b;3000000000",
        "2024;1;Vivo;3550308;FTTH;ok;12.9",
        "2024;1;Claro;3550308;FTTH;ok;1e3",
        "2024;1;Oi S.A.;3550308;FTTH;ok;1.234",
        "2024;1;TIM;3550308;FTTH;ok;1,5",
        "2024;1;SKY;3550308;FTTH;ok;",
    ])
    wh = warehouse_with_municipalities(spark, scratch)
    out = load_broadband(spark, broadband_lines(spark, [("Fixa_2024.csv", member)]), wh)
    assert (out.rejected, out.inserted, out.status) == (4, 5, "parcial")
    reasons = sorted(tuple(r.reasons) for r in wh.table(W.QUARANTINE_BANDA_LARGA).collect())
    assert reasons == [("acessos_range",), ("cod_ibge_unknown",), ("mes_range",), ("velocidade_length",)]
    counts = {r.id_operadora: r.acessos_total for r in wh.table(W.FATO_BANDA_LARGA).collect()}
    assert counts == {2: 12, 1: 1000, 4: 1, 3: 0, 5: 0}


def test_failed_members_are_skipped_and_reported(spark, scratch):
    header = "Ano;Mes;Empresa;Cod Municipio IBGE;Acessos"
    members = [
        ("Fixa_2024.csv", header + "\n2024;1;Vivo;3550308;5"),
        ("Fixa_2024_Extra.csv", header + "\n2024;1;Vivo;3509502;5\n2024;1;Vivo;3509502;5;9"),
        ("Fixa_2024_Municipios.csv", "Ano;Mes;Empresa;Código IBGE Município;Acessos\n2024;1;Vivo;3304557;5"),
    ]
    wh = warehouse_with_municipalities(spark, scratch)
    load_broadband(spark, broadband_lines(spark, members), wh)
    assert {r.cod_ibge for r in wh.table(W.FATO_BANDA_LARGA).collect()} == {3550308}
    # No technology column: technology and medium buckets are NULL.
    row = wh.table(W.FATO_BANDA_LARGA).first()
    assert (row.tecnologia, row.acessos_fibra, row.acessos_cabo) == (None, None, None)
    failures = {r.member: r.reason for r in wh.table(W.MEMBER_FAILURES).collect()}
    assert failures == {"Fixa_2024_Extra.csv": "excess_fields", "Fixa_2024_Municipios.csv": "no_code_column"}


def test_mobile_layout_variants_give_the_same_rows(spark, scratch):
    wide = "\n".join([
        "Empresa;Código IBGE Município;Tecnologia Geração;Modalidade de Cobrança;2024-01;2024-ab;2024-02;Acessos",
        "CLARO S.A.;3550308;4G;Pré-pago;10;99;20;777",
    ])
    reordered = "\n".join([
        "Modalidade de Cobrança;Tecnologia Geração;Cod Municipio IBGE;Empresa;2024-01;2024-02",
        "Pré-pago;4G;3550308;CLARO S.A.;10;20",
    ])
    long = "\n".join([
        "Ano;Mês;Empresa;Código IBGE Município;Tecnologia Geração;Modalidade de Cobrança;Acessos",
        "2024;1;CLARO S.A.;3550308;4G;Pré-pago;10",
        "2024.0;02;CLARO S.A.;3550308.0;4G;Pré-pago;20",
    ])
    results = []
    for i, text in enumerate([wide, reordered, long]):
        wh = warehouse_with_municipalities(spark, f"{scratch}/{i}")
        load_mobile(spark, mobile_lines(spark, text, name=f"Movel_2024_{i}_Colunas.csv"), wh)
        results.append(sorted(
            (r.data_referencia, r.id_operadora, r.cod_ibge, r.acessos_total, r.acessos_prepago, r.acessos_4g)
            for r in wh.table(W.FATO_MOVEL).collect()
        ))
    assert results[0] == results[1] == results[2] == [(JAN, 1, 3550308, 10, 10, 10), (FEB, 1, 3550308, 20, 20, 20)]


def test_unparseable_year_defaults_for_mobile_and_drops_for_broadband(spark, scratch):
    wh = warehouse_with_municipalities(spark, scratch)
    mobile = "\n".join([
        "Ano;Mês;Empresa;Código IBGE Município;Tecnologia Geração;Modalidade de Cobrança;Acessos",
        "n/d;3;CLARO S.A.;3550308;4G;Empresarial;10",
        "2024;1.5;CLARO S.A.;3550308;4G;Pré-pago;10",
    ])
    load_mobile(spark, mobile_lines(spark, mobile, name="Movel_Serie_Colunas.csv"), wh)
    rows = wh.table(W.FATO_MOVEL).collect()
    assert [(r.ano, r.mes, r.acessos_prepago) for r in rows] == [(2020, 3, 10)]
    header = "Ano;Mes;Empresa;Cod Municipio IBGE;Tecnologia;Velocidade;Acessos"
    load_broadband(spark, broadband_lines(spark, [("Fixa.csv", header + "\nn/d;3;Vivo;3550308;FTTH;a;1")]), wh)
    assert wh.table(W.FATO_BANDA_LARGA).count() == 0


def test_technology_aliases_coalesce_in_preset_order(spark, scratch):
    header = "Ano;Mes;Empresa;Cod Municipio IBGE;Tecnologia;Meio Acesso;Velocidade;Acessos"
    member = "\n".join([header, "2024;1;Vivo;3550308;;Cabo Coaxial;a;5", "2024;1;Vivo;3509502;FTTH;Radio;a;6"])
    wh = warehouse_with_municipalities(spark, scratch)
    load_broadband(spark, broadband_lines(spark, [("Fixa_2024.csv", member)]), wh)
    got = {r.cod_ibge: (r.tecnologia, r.acessos_cabo, r.acessos_fibra) for r in wh.table(W.FATO_BANDA_LARGA).collect()}
    assert got == {3550308: ("Cabo Coaxial", 5, 0), 3509502: ("Ftth", 0, 6)}


def test_resume_after_stop_equals_one_run(spark, scratch):
    header = "Empresa;Código IBGE Município;Tecnologia Geração;Modalidade de Cobrança;2024-01;2024-02"
    members = [
        (f"Movel_2024_{i}_Colunas.csv", f"{header}\nCLARO S.A.;3550308;4G;Pré-pago;{i};{i + 1}\nTIM;3509502;5G;Pós-pago;{i};1")
        for i in range(4)
    ]
    lines = line_table(spark, MOBILE_ARCHIVE, members)
    bb = broadband_lines(spark)
    single = warehouse_with_municipalities(spark, scratch + "/single")
    load_mobile(spark, lines, single)
    load_broadband(spark, bb, single, null_safe=True)
    for stop in (0, 2, 9):
        resumed = resume_after_stop(spark, feed(spark, GOLDEN_FEED), lines, bb, f"{scratch}/r{stop}", stop)
        for table in (W.FATO_MOVEL, W.FATO_BANDA_LARGA):
            cols = [c for c in resumed.table(table).columns if c not in ("id", "inserido_em")]
            a = sorted(tuple(r) for r in resumed.table(table).select(*cols).collect())
            b = sorted(tuple(r) for r in single.table(table).select(*cols).collect())
            assert a == b, (stop, table)


@pytest.mark.parametrize("partitions", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, scratch, partitions):
    header = "Empresa;Código IBGE Município;Tecnologia Geração;Modalidade de Cobrança;2024-01"
    rows = [f"CLARO S.A.;3550308;4G;Pré-pago;{i}" for i in range(1, 40)]
    lines = mobile_lines(spark, "\n".join([header, *rows]), name="Movel_2024_Colunas.csv").repartition(partitions)
    wh = warehouse_with_municipalities(spark, scratch)
    out = load_mobile(spark, lines, wh)
    assert (out.inserted, out.skipped) == (1, 38)
    assert wh.table(W.FATO_MOVEL).first().acessos_total == 1


def test_invariant_on_landed_tables(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    wh = W.open_warehouse(spark, scratch)
    m = load_municipalities(spark, spark.read.parquet(f"{d}/localities.parquet"), wh)
    mob = load_mobile(spark, spark.read.parquet(f"{d}/mobile_lines.parquet"), wh)
    bb = load_broadband(spark, spark.read.parquet(f"{d}/broadband_lines.parquet"), wh)
    for o in (m, mob, bb):
        assert o.offered == o.inserted + o.skipped + o.rejected
        assert o.inserted == wh.table(o.table).count()
    shares_by_state = R.market_share(wh).where(F.col("total_uf") > 0).groupBy("data_referencia", "sigla_uf").agg(
        F.sum("market_share_pct").alias("s")
    )
    assert shares_by_state.where(F.abs(F.col("s") - 100) > 0.05).count() == 0
    keys = wh.table(W.FATO_MOVEL).groupBy("data_referencia", "id_operadora", "cod_ibge").count()
    assert keys.where(F.col("count") > 1).count() == 0


def test_absent_columns_take_the_written_defaults(spark, scratch):
    # A long mobile member without year, month and count columns: window start, month 1, count 0.
    text = "\n".join([
        "Empresa;Código IBGE Município;Tecnologia Geração;Modalidade de Cobrança",
        "CLARO S.A.;3550308;4G;Pré-pago",
    ])
    wh = warehouse_with_municipalities(spark, scratch)
    load_mobile(spark, mobile_lines(spark, text, name="Movel_Serie_Colunas.csv"), wh)
    rows = [(r.ano, r.mes, r.acessos_total, r.acessos_4g) for r in wh.table(W.FATO_MOVEL).collect()]
    assert rows == [(2020, 1, 0, 0)]


def test_ids_stay_unique_after_an_interrupted_append(spark, scratch):
    wh = warehouse_with_municipalities(spark, scratch)
    load_mobile(spark, mobile_lines(spark), wh)
    # Simulate an append that died after writing rows but before recording its last id.
    wh.reserve_ids(W.FATO_MOVEL, "interrupted")
    start = wh.next_id(W.FATO_MOVEL)
    assert start > wh.table(W.FATO_MOVEL).agg(F.max("id")).first()[0]
    other = mobile_lines(spark, GOLDEN_MOBILE.replace("2024-01;2024-02", "2025-01;2025-02"), name="Movel_2025_Colunas.csv")
    load_mobile(spark, other, wh)
    ids = wh.table(W.FATO_MOVEL).select("id")
    assert ids.distinct().count() == ids.count() == 16


def test_repeated_lines_are_dropped_before_months_are_unfolded(spark, scratch, monkeypatch):
    """Counts are made up for the test."""
    head = "Empresa;Código IBGE Município;2024-01;2024-02"
    members = [
        ("A_2024_Colunas.csv", "\n".join([head, "Claro;3550308;99999999999;2", "Claro;3550308;3;4", "Claro;3550308;5;6", "Claro;3550308;7;8"])),
        ("B_2024_Colunas.csv", "\n".join([head + ";2024-03", "Claro;3550308;9;10;11", "Claro;3550308;12;13;14"])),
    ]
    wh = warehouse_with_municipalities(spark, scratch)
    out = load_mobile(spark, line_table(spark, MOBILE_ARCHIVE, members), wh)
    assert (out.offered, out.inserted, out.skipped, out.rejected) == (14, 3, 10, 1)
    # The first valid count of each month: January's is on the second line.
    assert sorted((r.mes, r.acessos_total) for r in wh.table(W.FATO_MOVEL).collect()) == [(1, 3), (2, 2), (3, 11)]

    unfolded = []
    whole = loads.explode_months
    monkeypatch.setattr(loads, "explode_months", lambda lines: unfolded.append(lines.count()) or whole(lines))
    assert loads.offered_rows(wh, out).count() == 3
    assert unfolded == [3]  # one line for each set of valid months
