"""Panels, the spread of 5G and rejected rows over small hand-made loads."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from telemart import entrypoints, presets
from telemart.plans import panels
from telemart.plans import warehouse as W
from telemart.plans.loads import load_broadband, load_mobile
from telemart.streaming.member_stream import MemberStream, refresh_market_share

from .builders import BROADBAND_ARCHIVE, MOBILE_ARCHIVE, feed, line_table, warehouse_with_municipalities

HEADER = "Empresa;Código IBGE Município;Tecnologia Geração;Modalidade de Cobrança;"
JAN, FEB, MAR = (dt.date(2024, m, 1) for m in (1, 2, 3))


def test_panel_has_gaps_as_null_and_5g_stays_reached(spark, scratch):
    wh = warehouse_with_municipalities(spark, scratch)
    text = HEADER + "2024-01;2024-03\nTIM;3550308;5G;Pré-pago;5;0\nVIVO;3550308;4G;Pré-pago;2;4\nTIM;3509502;5G;Pré-pago;0;3"
    load_mobile(spark, line_table(spark, MOBILE_ARCHIVE, [("Movel_2024_Colunas.csv", text)]), wh)
    fixed = "Ano;Mes;Empresa;Cod Municipio IBGE;Tecnologia;Velocidade;Acessos\n2024;2;Vivo;3550308;FTTH;x;40"
    load_broadband(spark, line_table(spark, BROADBAND_ARCHIVE, [("Banda_Larga_2024.csv", fixed)]), wh)
    rows = {(r.cod_ibge, r.data_referencia): r for r in panels.municipality_panel(wh).collect()}
    assert len(rows) == 4 * 3
    assert [rows[3550308, m].movel for m in (JAN, FEB, MAR)] == [7, None, 4]
    assert [rows[3550308, m].banda_larga for m in (JAN, FEB, MAR)] == [None, 40, None]
    assert rows[3550308, MAR].movel_change is None
    reached = {(r.sigla_uf, r.data_referencia): tuple(r)[2:] for r in panels.rollout_5g(wh).collect()}
    assert len(reached) == 3 * 2
    assert reached["SP", JAN] == (1, 1, 2, Decimal("50.00"))
    assert reached["SP", MAR] == (1, 2, 2, Decimal("100.00"))
    assert reached["RJ", MAR] == (0, 0, 1, Decimal("0.00"))


def test_panel_and_rollout_of_an_empty_warehouse(spark, scratch):
    wh = warehouse_with_municipalities(spark, scratch)
    assert panels.municipality_panel(wh).count() == panels.rollout_5g(wh).count() == 0


def test_rejected_rows_count_under_each_reason(spark):
    rejected = spark.createDataFrame(
        [("a", 0, ["x", "y"]), ("a", 0, ["x"]), ("a", 1, ["y"])], "archive string, member_idx int, reasons array<string>"
    )
    members = spark.createDataFrame([("a", 0, "m0"), ("a", 1, "m1")], "archive string, member_idx int, member string")
    got = {tuple(r)[2:] for r in panels.quarantine_summary(rejected, "t", members).collect()}
    assert got == {(0, "x", "m0", 2, 2), (0, "y", "m0", 1, 2), (1, "y", "m1", 1, 1)}


def test_summed_keys_out_of_range_are_quarantined(spark, scratch):
    wh = warehouse_with_municipalities(spark, scratch)
    text = HEADER + "2024-01\nTIM;3550308;5G;Pré-pago;2000000000\nTIM;3550308;4G;Pré-pago;2000000000\nVIVO;3550308;4G;Pré-pago;2"
    out = load_mobile(spark, line_table(spark, MOBILE_ARCHIVE, [("Movel_2024_Colunas.csv", text)]), wh, on_duplicate="sum")
    assert (out.offered, out.inserted, out.rejected) == (2, 1, 1)
    assert [tuple(r) for r in wh.table(W.QUARANTINE_MOVEL).select("acessos_total", "reasons").collect()] == [(4_000_000_000, ["acessos_range"])]


def test_new_files_in_a_source_folder_are_seen(spark, scratch):
    def land(name, rows):
        rows.write.mode("append").parquet(f"{scratch}/{name}.parquet")

    land("localities", feed(spark, [(3550308, "São Paulo", "SP", "SP")]))
    land("broadband_lines", line_table(spark, BROADBAND_ARCHIVE, [("Banda_Larga_2024.csv", "Ano;Mes")]))
    land("mobile_lines", line_table(spark, MOBILE_ARCHIVE, [("Movel_2024_Colunas.csv", HEADER + "2024-01")]))
    before = entrypoints.member_headers(spark, scratch).select("archive", "member_idx").distinct().count()
    land("mobile_lines", line_table(spark, MOBILE_ARCHIVE, [("Movel_2025_Colunas.csv", HEADER + "2025-01")], start_idx=1))
    assert entrypoints.member_headers(spark, scratch).select("archive", "member_idx").distinct().count() == before + 1


def test_market_share_is_made_up_after_a_stop_between_load_and_refresh(spark, scratch):
    texts = [HEADER + f"2024-01\nTIM;3550308;5G;Pré-pago;{n}" for n in (1, 2)]  # two archives disagree on one key
    tables = [line_table(spark, f"{i}_{MOBILE_ARCHIVE}", [("Movel_2024_Colunas.csv", t)]) for i, t in enumerate(texts)]
    sizes = spark.createDataFrame(
        [(f"{i}_{MOBILE_ARCHIVE}", 0, len(t.encode()) + 1) for i, t in enumerate(texts)],
        "archive string, member_idx int, size_bytes bigint",
    )
    wh = warehouse_with_municipalities(spark, f"{scratch}/warehouse")

    def stop(outcome):
        raise RuntimeError("stopped before the refresh")

    stream = MemberStream(spark, wh, presets.MOBILE, sizes, f"{scratch}/state", on_loaded=stop)
    batch = tables[0].union(tables[1])
    try:
        stream.process(batch, 0)
    except RuntimeError:
        pass
    stream.on_loaded = refresh_market_share(wh, f"{scratch}/share")
    stream.process(batch, 0)
    assert [r[0] for r in spark.read.parquet(f"{scratch}/share").select(F.col("acessos")).collect()] == [1]
