"""Successive deliveries of raw files against hand-worked facts, audit rows, revisions and changes.

All names, codes and counts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import io
import json
import zipfile

import pytest

from telemart import entrypoints as E
from telemart import presets

OPERATORS = {name: number for number, name, *_ in presets.OPERATOR_SEED}
HEAD = "Empresa;Código IBGE Município;Tecnologia Geração;Modalidade de Cobrança;"
BROADBAND = "Ano;Mes;Empresa;Cod Municipio IBGE;Tecnologia;Velocidade;Acessos\n"


def archive(**members) -> bytes:
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as z:
        for name, text in members.items():
            z.writestr(f"{name}.csv", text)
    return data.getvalue()


def town(code, name, first=None, second=None) -> dict:
    out = {"id": code, "nome": name}
    if first:
        out["microrregiao"] = {"mesorregiao": {"UF": {"sigla": first}}}
    if second:
        out["regiao-imediata"] = {"regiao-intermediaria": {"UF": {"sigla": second}}}
    return out


def feed(*towns) -> bytes:
    return json.dumps(towns).encode()


OCT, NOV, DEC = dt.date(2025, 10, 1), dt.date(2025, 11, 1), dt.date(2025, 12, 1)
FILES = [
    ("f1.json", OCT, feed(town(1, "Um", "SP"), town(2, "Dois", "xx"), town(3, "Tres", None, "RJ"), town(1, "Um", "SP"))),
    ("movel_1.zip", OCT, archive(
        m_2025_Colunas=HEAD + '2025-01\r\n"Claro\r\nSul";1;4G;Pré-pago;10\r\nTIM;2;5G;Pós-pago;20\r\nTIM;1;5G;Pré-pago;5',
        t_Colunas="Ano;Mês;Empresa;Código IBGE Município;Tecnologia Geração;Acessos;Acessos 4G;Acessos 5G;Acessos Prepago\n"
                  "2025;2;Vivo;1;Todas;9;4;5;\n2025;2;Vivo;3;5G;8;1;2;3",
        broken_Colunas=HEAD.encode("latin-1") + b"2025-01\nTIM;1;5G;x;99",
    )),
    ("banda_larga_1.zip", OCT, archive(b_2025=BROADBAND + "2025;1;Oi;1;FTTH;;3\n2025;1;Oi;1;FTTH;10M;4")),
    ("f2.json", NOV, feed(town(1, "Um Novo", "SP"), town(2, "Dois", "SP"))),
    ("movel_2.zip", NOV, archive(m_2025_Colunas=HEAD + "2025-01\nClaro;1;4G;Pré-pago;11\nTIM;2;5G;Pós-pago;20\nTIM;1;5G;Pré-pago;6")),
    ("banda_larga_2.zip", NOV, b"PK cut short"),
    ("f3.json", DEC, b'[{"id": 1'),
    ("movel_3.zip", DEC, archive(m_2025_Colunas=HEAD + "2025-01\nClaro;1;4G;Pré-pago;12\nTIM;1;5G;Pré-pago;5")),
    ("banda_larga_3.zip", DEC, archive(b_2025=BROADBAND + "2025;1;Oi;1;FTTH;;3\n2025;1;Oi;1;FTTH;10M;7")),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("deliveries"))
    spark.createDataFrame(FILES, "file string, delivered date, content binary").write.parquet(f"{folder}/source_files.parquet")
    return folder


def test_municipalities_keep_their_first_valid_object(spark, folder):
    got = sorted(tuple(r) for r in E.load_feed_documents(spark, folder).collect())
    assert got == [(1, "Um", "SP", False), (2, "Dois", "SP", False), (3, "Tres", "RJ", False)]


def test_facts_after_three_deliveries(spark, folder):
    rows = E.delivery_refresh(spark, folder).collect()
    mobile = [
        (r.mes, r.id_operadora, r.cod_ibge, r.acessos_total, r.acessos_prepago, r.acessos_pospago, r.acessos_4g, r.acessos_5g, r.fonte_arquivo)
        for r in rows if r.tabela == "fato_movel"
    ]
    member, totals = "m_2025_Colunas.csv", "t_Colunas.csv"
    assert sorted(mobile, key=str) == sorted([
        (1, OPERATORS["Claro"], 1, 10, 10, None, 10, None, member),  # its name spans two lines
        (1, OPERATORS["TIM"], 1, 5, 5, None, None, 5, member),
        (1, OPERATORS["TIM"], 2, 20, None, 20, None, 20, member),  # rejected until its municipality was known
        (2, OPERATORS["Vivo"], 1, 9, None, None, 4, 5, totals),  # buckets from columns of their own
        (2, OPERATORS["Vivo"], 3, 8, 3, None, 1, 8, totals),  # the label wins over the column
    ], key=str)
    broadband = sorted((r.velocidade_contratada or "", r.acessos_total, r.acessos_fibra, r.fonte_arquivo) for r in rows if r.tabela != "fato_movel")
    assert broadband == [("", 3, 3, "banda_larga_1.zip"), ("", 3, 3, "banda_larga_3.zip"), ("10M", 4, 4, "banda_larga_1.zip")]


def test_audit_rows_and_id_ranges(spark, folder):
    rows = sorted(E.etl_log_history(spark, folder).collect(), key=lambda r: r.id)
    got = [(r.run_id, r.tabela_destino, r.arquivo_origem, r.status, r.linhas_inseridas, r.linhas_ignoradas, r.linhas_erro) for r in rows]
    assert got == [
        (1, "dim_municipios", "f1.json", "parcial", 2, 1, 1),
        (1, "fato_movel", "movel_1.zip", "parcial", 4, 0, 1),
        (1, "fato_banda_larga", "banda_larga_1.zip", "sucesso", 2, 0, 0),
        (2, "dim_municipios", "f2.json", "sucesso", 1, 1, 0),
        (2, "fato_movel", "movel_2.zip", "sucesso", 1, 2, 0),
        (2, "fato_banda_larga", "banda_larga_2.zip", "erro", 0, 0, 0),
        (3, "dim_municipios", "f3.json", "erro", 0, 0, 0),
        (3, "fato_movel", "movel_3.zip", "sucesso", 0, 2, 0),
        (3, "fato_banda_larga", "banda_larga_3.zip", "sucesso", 1, 1, 0),
    ]
    assert [r.mensagem_erro is not None for r in rows] == [r.status == "erro" for r in rows]
    assert all((r.first_id is None) == (r.linhas_inseridas == 0 or r.tabela_destino == "dim_municipios") for r in rows)
    for table in ("fato_movel", "fato_banda_larga"):
        ranges = [(r.first_id, r.last_id) for r in rows if r.tabela_destino == table and r.first_id is not None]
        assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_only_lasting_revisions_are_reported(spark, folder):
    rows = E.fact_revisions(spark, folder).collect()
    got = sorted((r.tabela, r.cod_ibge, r.velocidade_contratada, r.stored_total, r.latest_total, r.change, r.restated_on) for r in rows)
    # TIM's count went from 5 to 6 and back, so it isn't among them.
    assert got == [("fato_banda_larga", 1, "10M", 4, 7, 3, DEC), ("fato_movel", 1, None, 10, 12, 2, DEC)]


def test_every_published_value_has_its_dates(spark, folder):
    rows = E.fact_history(spark, folder).collect()
    got = {(r.tabela[5:], r.data_referencia.month, r.id_operadora, r.cod_ibge, r.velocidade_contratada, r.version):
           (r.acessos_total, r.valid_from, r.valid_to) for r in rows}
    claro, tim, vivo, oi = (OPERATORS[name] for name in ("Claro", "TIM", "Vivo", "Oi"))
    assert got == {
        ("movel", 1, claro, 1, None, 1): (10, OCT, NOV), ("movel", 1, claro, 1, None, 2): (11, NOV, DEC), ("movel", 1, claro, 1, None, 3): (12, DEC, None),
        ("movel", 1, tim, 1, None, 1): (5, OCT, NOV), ("movel", 1, tim, 1, None, 2): (6, NOV, DEC), ("movel", 1, tim, 1, None, 3): (5, DEC, None),
        ("movel", 1, tim, 2, None, 1): (20, NOV, None),  # unknown municipality before, not published after
        ("movel", 2, vivo, 1, None, 1): (9, OCT, None), ("movel", 2, vivo, 3, None, 1): (8, OCT, None),
        ("banda_larga", 1, oi, 1, None, 1): (3, OCT, None),  # published twice alike, without a speed
        ("banda_larga", 1, oi, 1, "10M", 1): (4, OCT, DEC), ("banda_larga", 1, oi, 1, "10M", 2): (7, DEC, None),
    }
    assert len(rows) == E.fact_history(spark, folder).count()  # recorded once


def test_deliveries_are_compared_with_the_one_before(spark, folder):
    rows = E.delivery_comparison(spark, folder).collect()
    got = {(r.delivered, r.service, r.data_referencia.month): (r.rows, r.acessos, r.prev_rows, r.prev_acessos, r.change_pct and str(r.change_pct)) for r in rows}
    assert got == {
        (OCT, presets.MOBILE, 1): (3, 35, None, None, None), (OCT, presets.MOBILE, 2): (2, 17, None, None, None),
        (NOV, presets.MOBILE, 1): (3, 37, 3, 35, "5.71"), (NOV, presets.MOBILE, 2): (0, 0, 2, 17, "-100.00"),
        (DEC, presets.MOBILE, 1): (2, 17, 3, 37, "-54.05"),
        (OCT, presets.BROADBAND, 1): (2, 7, None, None, None), (NOV, presets.BROADBAND, 1): (0, 0, 2, 7, "-100.00"),
        (DEC, presets.BROADBAND, 1): (2, 10, 0, 0, None),
    }
