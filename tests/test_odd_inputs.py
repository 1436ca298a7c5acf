"""Cells, files and sources that must not stop a load. All values are made up for the tests."""

from __future__ import annotations

import io
import json
from contextlib import redirect_stdout

from telemart.plans import warehouse as W
from telemart.plans.loads import load_broadband, load_mobile, mobile_candidates
from telemart.plans.refresh import monthly_refresh
from telemart.sources.feed import flatten_feed, read_feed_json
from telemart.plans.staging import service_layouts
from telemart import presets

from .builders import BROADBAND_ARCHIVE, GOLDEN_BROADBAND, GOLDEN_FEED, GOLDEN_MOBILE, MOBILE_ARCHIVE, feed, line_table, warehouse_with_municipalities

LONG_MOBILE = "Empresa;Código IBGE Município;Tecnologia Geração;Modalidade de Cobrança;Ano;Mês;Acessos\n"


def test_a_huge_year_is_outside_the_window_and_a_huge_count_is_rejected(spark, scratch):
    wh = warehouse_with_municipalities(spark, scratch)
    text = LONG_MOBILE + "TIM;3550308;4G;Pré-pago;3000000000;1;5\nTIM;3550308;4G;Pré-pago;2024;1;1e20\nTIM;3550308;4G;Pré-pago;2024;2;1e40\nVivo;3550308;4G;Pré-pago;2024;1;7\n"
    out = load_mobile(spark, line_table(spark, MOBILE_ARCHIVE, [("M_2024_Colunas.csv", text)]), wh)
    assert (out.offered, out.inserted, out.rejected) == (3, 1, 2)
    assert {tuple(r.reasons) for r in wh.table(W.QUARANTINE_MOVEL).collect()} == {("acessos_range",)}


def test_sums_beyond_a_long_are_rejected(spark, scratch):
    wh = warehouse_with_municipalities(spark, scratch)
    head = "Ano;Mes;Empresa;Cod Municipio IBGE;Tecnologia;Velocidade;Acessos\n"
    text = head + "2024;1;Vivo;3550308;FTTH;x;9e18\n" * 2 + "2024;1;Claro;3550308;FTTH;x;4\n"
    out = load_broadband(spark, line_table(spark, BROADBAND_ARCHIVE, [("F_2024.csv", text)]), wh)
    assert (out.inserted, out.rejected) == (1, 1)


def test_members_with_either_line_end_give_the_same_facts(spark, scratch):
    facts = []
    for end in ("\n", "\r\n"):
        wh = warehouse_with_municipalities(spark, f"{scratch}/{len(end)}")
        lines = line_table(spark, MOBILE_ARCHIVE, [("M_2024_Colunas.csv", GOLDEN_MOBILE)])
        if end == "\r\n":
            lines = lines.selectExpr("* except (line)", "concat(line, '\\r') as line")
        load_mobile(spark, lines, wh)
        facts.append(sorted(map(tuple, wh.table(W.FATO_MOVEL).drop("id", "inserido_em").collect()), key=str))
    assert facts[0] == facts[1] and len(facts[0]) == 8


def test_reads_the_feed_as_the_service_sends_it(spark, tmp_path):
    uf = lambda sigla: {"UF": {"id": 1, "sigla": sigla, "nome": "n"}}
    towns = [{"id": 1, "nome": "A", "microrregiao": {"id": 1, "nome": "m", "mesorregiao": {"id": 1, "nome": "m", **uf("SP")}}},
             {"id": 2, "nome": "B", "microrregiao": None, "regiao-imediata": {"id": 1, "nome": "r", "regiao-intermediaria": {"id": 1, "nome": "r", **uf("MT")}}}]
    (tmp_path / "feed.json").write_text(json.dumps(towns, indent=1))
    assert {(r.cod_ibge, r.sigla_uf) for r in flatten_feed(read_feed_json(spark, str(tmp_path / "feed.json"))).collect()} == {(1, "SP"), (2, "MT")}


def test_a_source_that_cannot_be_read_leaves_an_error_and_the_rest_loads(spark, tmp_path):
    line_table(spark, MOBILE_ARCHIVE, [("M_2024_Colunas.csv", GOLDEN_MOBILE)]).write.parquet(str(tmp_path / "mobile"))
    mobile = spark.read.parquet(str(tmp_path / "mobile"))
    for part in (tmp_path / "mobile").glob("part-*"):
        part.write_bytes(b"broken off")
    broadband = line_table(spark, BROADBAND_ARCHIVE, [("Fixa_2024.csv", GOLDEN_BROADBAND)])
    result = monthly_refresh(spark, feed(spark, GOLDEN_FEED), mobile, broadband, str(tmp_path / "warehouse"))
    assert {r[0]: r[5] for r in result.summary().collect()}[W.FATO_MOVEL] == "erro"
    assert result.by_table()[W.FATO_BANDA_LARGA].inserted == 5
    assert [r.tabela_destino for r in result.warehouse.table(W.ETL_LOG).where("status = 'erro'").collect()] == [W.FATO_MOVEL]


def test_lines_are_split_once(spark, scratch):
    wh = warehouse_with_municipalities(spark, scratch)
    lines = line_table(spark, MOBILE_ARCHIVE, [("M_2024_Colunas.csv", GOLDEN_MOBILE)])
    layouts = service_layouts(lines, presets.MOBILE, presets.DEFAULT_YEARS, with_stats=False)
    with redirect_stdout(io.StringIO()) as plan:
        mobile_candidates(lines, wh, presets.DEFAULT_YEARS, layouts).explain("formatted")
    assert plan.getvalue().count("regexp_extract_all(") == 1
