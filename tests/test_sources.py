"""Member selection, member layouts, cell scans, the feed and archive extraction."""

from __future__ import annotations

import io
import zipfile

from pyspark.sql import functions as F

from telemart import presets
from telemart.plans.staging import service_layouts
from telemart.sources.feed import flatten_feed
from telemart.sources.lines import member_cells
from telemart.sources.manifest import member_manifest

from .builders import BROADBAND_ARCHIVE, MOBILE_ARCHIVE, feed, line_table


def test_member_selection_rule(spark):
    names = [
        "A_2024_Colunas.CSV", "A_2024.csv", "A_2019_Colunas.csv", "A_2019-2020_Colunas.csv",
        "A_2019-2026_Colunas.csv", "A_2026_Colunas.csv", "A_2004_Colunas.csv", "A_Colunas.csv", "notes.txt",
    ]
    rows = [(MOBILE_ARCHIVE, i, n) for i, n in enumerate(names)] + [
        (BROADBAND_ARCHIVE, i, n) for i, n in enumerate(names)
    ]
    listing = spark.createDataFrame(rows, "archive string, member_idx int, member string")
    got = {(r.service, r.member): r.read for r in member_manifest(listing).collect()}
    mobile = [True, False, False, True, False, True, True, True, False]
    broadband = [True, True, False, True, False, True, True, True, False]
    for name, m, b in zip(names, mobile, broadband):
        assert got[(presets.MOBILE, name)] is m, name
        assert got[(presets.BROADBAND, name)] is b, name


def test_window_start_at_or_before_2005_never_prunes(spark):
    listing = spark.createDataFrame([(MOBILE_ARCHIVE, 0, "A_2004_Colunas.csv")], "archive string, member_idx int, member string")
    assert member_manifest(listing, years=(2005, 2010)).first().read is True


def test_layouts_failures_and_aliases(spark):
    lines = line_table(spark, BROADBAND_ARCHIVE, [
        ("ok_2024.csv", "\ufeffANO;MES;PRESTADORA;CODIGO MUNICIPIO IBGE;MEIO ACESSO;FAIXA VELOCIDADE;QUANTIDADE\n2024;1;X;1;FTTH;a;1"),
        ("extra_2024.csv", "Ano;Mes;Empresa;Cod Municipio IBGE;Acessos\n2024;1;X;1;1\n2024;1;X;1;1;9"),
        ("mobile_alias_2024.csv", "Ano;Mes;Empresa;Código IBGE Município;Acessos\n2024;1;X;1;1"),
        ("short_2024.csv", "Ano;Mes;Empresa;Cod Municipio IBGE;Acessos\n2024;1"),
        ("readme.txt", "free text"),
    ])
    lay = {r.member: r for r in service_layouts(lines, presets.BROADBAND, materialize=False).collect()}
    assert set(lay) == {"ok_2024.csv", "extra_2024.csv", "mobile_alias_2024.csv", "short_2024.csv"}
    assert lay["ok_2024.csv"].failure is None
    assert lay["ok_2024.csv"].has_tecnologia and lay["ok_2024.csv"].pos_acessos == [-1, 6]
    assert lay["extra_2024.csv"].failure == "excess_fields"
    assert lay["mobile_alias_2024.csv"].failure == "no_code_column"
    assert lay["short_2024.csv"].failure is None


def test_member_cells_pad_short_lines_and_drop_excess_members(spark):
    lines = line_table(spark, BROADBAND_ARCHIVE, [
        ("a.csv", 'Ano;Empresa;Acessos\n2024;"Rede; Sul";NA\n2024'),
        ("b.csv", "Ano;Empresa\n2024;X;extra"),
    ])
    lay = service_layouts(lines, presets.BROADBAND, materialize=False)
    cells = sorted((r.line_no, r.position, r.column_name, r.value) for r in member_cells(lines, lay).collect())
    assert cells == [
        (1, 1, "ano", "2024"), (1, 2, "empresa", "Rede; Sul"), (1, 3, "acessos", None),
        (2, 1, "ano", "2024"), (2, 2, "empresa", None), (2, 3, "acessos", None),
    ]


def test_feed_flatten_golden(spark):
    entries = [
        (3550308, "São Paulo", "SP", "SP"),
        (3509502, "Campinas", "SP", "-"),
        (3304557, "Rio de Janeiro", "RJ", "RJ"),
        (9000001, "Vila Nova", "-", "MT"),
        (9000002, "Sem Estado", "-", "-"),
        (9000003, "Sigla Nula", None, "GO"),
        (9000004, "Conflito", "PR", "SC"),
    ]
    flat = {r.cod_ibge: r for r in flatten_feed(feed(spark, entries)).collect()}
    assert set(flat) == {3550308, 3509502, 3304557, 9000001, 9000003, 9000004}
    assert (flat[3550308].sigla_uf, flat[3550308].capital) == ("SP", True)
    assert (flat[3509502].sigla_uf, flat[3509502].capital) == ("SP", False)
    assert flat[3304557].capital is True
    assert (flat[9000001].sigla_uf, flat[9000001].path) == ("MT", "second")
    # An explicit NULL sigla on the first path falls back to the second path.
    assert flat[9000003].sigla_uf == "GO"
    assert (flat[9000004].sigla_uf, flat[9000004].conflict) == ("PR", True)


def archive_of(members) -> bytes:
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w", zipfile.ZIP_DEFLATED) as z:
        for name, content in members:
            z.writestr(name, content)
    return data.getvalue()


def test_manifest_on_landed_tables(spark, data_root):
    members = spark.read.parquet(f"{data_root}/sf0.001/archive_members.parquet")
    m = member_manifest(members)
    assert m.count() == members.count()
    read = {r.member for r in m.where(F.col("read")).collect()}
    assert all(n.lower().endswith(".csv") for n in read)
