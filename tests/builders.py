"""Builders for small hand-made inputs: line tables, feeds and warehouses.

All company names, codes and counts below are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemart.plans.warehouse import Warehouse, open_warehouse
from telemart.sources.feed import FEED_SCHEMA

MOBILE_ARCHIVE = "acessos_telefonia_movel_teste.zip"
BROADBAND_ARCHIVE = "acessos_banda_larga_fixa_teste.zip"


def line_table(spark: SparkSession, archive: str, members: list[tuple[str, str]], start_idx: int = 0) -> DataFrame:
    """One row per line of each (member name, text) pair; line 0 is the header."""
    rows = []
    for offset, (name, text) in enumerate(members):
        for no, line in enumerate(text.split("\n")):
            rows.append((archive, start_idx + offset, name, no, line))
    return spark.createDataFrame(rows, "archive string, member_idx int, member string, line_no bigint, line string")


def feed(spark: SparkSession, entries: list[tuple]) -> DataFrame:
    """Feed objects from (id, name, first-path sigla or None/'-', second-path sigla or None/'-').

    ``'-'`` means the whole path is absent (a NULL struct); None means the struct exists
    with a NULL sigla.
    """
    rows = []
    for code, name, first, second in entries:
        micro = None if first == "-" else (1, "micro", (2, "meso", (3, first, "estado")))
        imed = None if second == "-" else (4, "imediata", (5, "intermediaria", (6, second, "estado")))
        rows.append((code, name, micro, imed))
    return spark.createDataFrame(rows, FEED_SCHEMA)


# Municipalities of the golden cases (made up apart from the public capital codes).
GOLDEN_FEED = [
    (3550308, "São Paulo", "SP", "SP"),
    (3509502, "Campinas", "SP", "-"),
    (3304557, "Rio de Janeiro", "RJ", "RJ"),
    (9000001, "Vila Nova", "-", "MT"),
    (9000002, "Sem Estado", "-", "-"),
]

BOM = "\ufeff"

GOLDEN_MOBILE = BOM + "\n".join([
    "Empresa;Código IBGE Município;Tecnologia Geração;Modalidade de Cobrança;2019-12;2024-01;2024-02",
    "CLARO S.A.;3550308;4G;Pré-pago;9;100;120",
    "CLARO S.A.;3550308;5G;Pós-pago;9;50;60",
    "Telefônica Brasil;3550308;5G;Pós-pago;9;200;180",
    "OPTIMUS NET;3509502;3G;Pré-pago;9;100;",
    "Rede Local;3304557;4G;Pós-pago;9;x;30",
    "TIM;;4G;Pré-pago;9;7;7",
])

GOLDEN_BROADBAND = "\n".join([
    "Ano;Mes;Empresa;Cod Municipio IBGE;Tecnologia;Velocidade;Acessos",
    "2024;1;Claro;3550308;HFC;> 34Mbps;10",
    "2024;1;CLARO S.A.;3550308; hfc ;> 34Mbps;5",
    "2024;1;Vivo;3550308;FTTH;> 34Mbps;40",
    "2024;1;Goias Net;3509502;WI-FI;;3",
    "2024;1;SKY;3304557;Cabo de fibra;> 34Mbps;2",
    "2024;1;;3304557;;;4",
    "2019;1;Vivo;3550308;FTTH;> 34Mbps;99",
    "n/d;1;Vivo;3550308;FTTH;> 34Mbps;99",
])


def warehouse_with_municipalities(spark: SparkSession, location: str, entries=None) -> Warehouse:
    from telemart.plans.loads import load_municipalities

    wh = open_warehouse(spark, location)
    load_municipalities(spark, feed(spark, entries or GOLDEN_FEED), wh)
    return wh
