"""The company directory against plain Python over small members. All names and counts are made up for the tests."""

from __future__ import annotations

import datetime as dt

from telemart import entrypoints as E
from telemart.plans.providers import company_form

from .builders import BROADBAND_ARCHIVE, GOLDEN_FEED, MOBILE_ARCHIVE, feed, line_table

MOBILE = "\n".join([
    "Empresa;Código IBGE Município;2024-01;2024-02",
    "Telefônica S.A.;3550308;10;20",
    "TELEFONICA S/A;3550308;99;99",  # the same company, so the first row of each month counts
    "Telefo\u0302nica S.A.;3509502;1;0",  # a decomposed accent
    "Telefônica S.A.;3304557;5;6",
    "Rede Local;3550308;7;0",
    "rede  local;77;8;8",  # unknown municipality, but a spelling
    "...;3550308;1;1",
    ";3550308;1;1",
])
FIRST = "\n".join([
    "Ano;Mes;Empresa;Cod Municipio IBGE;Tecnologia;Velocidade;Acessos",
    "2024;1;Net Norte;3550308;FTTH;1Gbps;3",
    "2024;1;NET NORTE;3550308;FTTH;1Gbps;4",  # summed within the member
    "2024;1;Vila Fibra;3550308;FTTH;;2",
    "2024;2;Vila Fibra;3509502;FTTH;;2",
])
SECOND = "\n".join([
    "Ano;Mes;Prestadora;Cod Municipio IBGE;Tecnologia;Velocidade;Acessos",
    "2024;1;net-norte;3550308;FTTH;1Gbps;50",  # key taken by the first member
    "2024;2;Vila Fibra;3509502;FTTH;;5",  # no speed: stored once more
])


def test_spellings_share_a_form(spark):
    names = ["Telefônica  S.A.", " TELEFO\u0302NICA s/a", "ＴＩＭ №1", "--", "", None]
    rows = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, name string").select("i", company_form("name").alias("form"))
    assert [r.form for r in sorted(rows.collect())] == ["TELEFONICA S A", "TELEFONICA S A", "TIM NO1", "", "", None]


def test_companies_of_both_services(spark, scratch):
    line_table(spark, MOBILE_ARCHIVE, [("M_2024_Colunas.csv", MOBILE)]).write.parquet(f"{scratch}/mobile_lines.parquet")
    line_table(spark, BROADBAND_ARCHIVE, [("A_2024.csv", FIRST), ("B_2024.csv", SECOND)]).write.parquet(f"{scratch}/broadband_lines.parquet")
    feed(spark, GOLDEN_FEED).write.parquet(f"{scratch}/localities.parquet")
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert sorted(tuple(r) for r in E.provider_directory(spark, scratch).collect()) == [
        ("fato_banda_larga", "NET NORTE", "NET NORTE", 3, "Outras", january, january, 0, 0, 0),
        ("fato_banda_larga", "VILA FIBRA", "Vila Fibra", 1, "Outras", january, february, 1, 1, 7),
        ("fato_movel", "REDE LOCAL", "Rede Local", 2, "Outras", january, february, 0, 0, 0),
        ("fato_movel", "TELEFONICA S A", "Telefônica S.A.", 3, "Vivo", january, february, 2, 2, 26),
    ]
