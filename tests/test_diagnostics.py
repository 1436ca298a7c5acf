"""Reports on raw members against hand-worked answers. All names and counts are made up for the tests."""

from __future__ import annotations

import pytest

from telemart import entrypoints as E
from telemart.plans.refresh import incremental_member_load

from .builders import BROADBAND_ARCHIVE, GOLDEN_BROADBAND, GOLDEN_FEED, GOLDEN_MOBILE, MOBILE_ARCHIVE, feed, line_table

TWO_COMPANIES = "Ano;Mes;Prestadora;Empresa;Cod Municipio IBGE;Acessos\n2024;1;Vivo;;3550308;12.99999999999\n2024;1;Sky;Claro;3550308.00000000001;1\n2024;13;Oi;Claro;77;\r"


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("landed"))
    mobile = line_table(spark, MOBILE_ARCHIVE, [("M_2024_Colunas.csv", GOLDEN_MOBILE)])
    broadband = line_table(spark, BROADBAND_ARCHIVE, [("B_2024.csv", GOLDEN_BROADBAND), ("C_2025.csv", TWO_COMPANIES)])
    mobile.write.parquet(f"{folder}/mobile_lines.parquet")
    broadband.write.parquet(f"{folder}/broadband_lines.parquet")
    feed(spark, GOLDEN_FEED).write.parquet(f"{folder}/localities.parquet")
    return folder


def test_each_line_has_one_company(spark, landed):
    got = {r.company: (r.operator, r.id_operadora, r.rows) for r in E.company_operator_map(spark, landed).collect()}
    assert got == {
        "CLARO S.A.": ("Claro", 1, 3), "Telefônica Brasil": ("Vivo", 2, 1), "OPTIMUS NET": ("TIM", 3, 1), "Rede Local": ("Outras", 6, 1),
        "TIM": ("TIM", 3, 1), "Claro": ("Claro", 1, 3), "Vivo": ("Vivo", 2, 4), "Goias Net": ("Oi", 4, 1), "SKY": ("SKY", 5, 1), None: ("Outras", 6, 1),
    }


def test_numbers_are_cut_not_rounded(spark, landed):
    got = {(r.kind, r.raw): (r.parsed, r.cells) for r in E.count_parse_audit(spark, landed).collect()}
    assert got["count", "12.99999999999"] == (12, 1) and got["code", "3550308.00000000001"] == (None, 1)
    assert got["count", "x"] == (0, 1) and got["year", "n/d"] == (None, 1) and got["month", "13"] == (13, 1)


def test_cells_are_verbatim(spark, landed):
    cells = [r for r in E.csv_member_scan(spark, landed).collect() if r.member == "C_2025.csv" and r.line_no == 3]
    assert [(r.position, r.column_name, r.value) for r in sorted(cells, key=lambda r: r.position)] == [
        (1, "ano", "2024"), (2, "mes", "13"), (3, "prestadora", "Oi"), (4, "empresa", "Claro"), (5, "cod_municipio_ibge", "77"), (6, "acessos", "\r"),
    ]


def test_late_rows_labels_and_repeats(spark, landed):
    late = [(r.member_idx, r.member_year, r.ano, r["rows"]) for r in E.late_rows_report(spark, landed).collect()]
    assert late == [(1, 2025, 2024, 2)]  # the code in its second line is no number
    labels = {r.label: (r.label_out, r.fibra, r["rows"]) for r in E.technology_labels(spark, landed).collect()}
    assert labels["Cabo de fibra"] == ("Cabo De Fibra", True, 1) and labels["WI-FI"] == ("Wi-Fi", False, 1)
    assert E.duplicate_line_report(spark, landed).count() == 0


def test_rejected_and_orphan_rows(spark, landed):
    rejected = E.broadband_rejected_rows(spark, landed).collect()
    assert [(r.cod_ibge, sorted(r.reasons)) for r in rejected] == [(77, ["cod_ibge_unknown", "mes_range"])]
    assert E.mobile_rejected_rows(spark, landed).count() == 0
    assert [(r.service, r.cod_ibge, r["rows"]) for r in E.orphan_fact_rows(spark, landed).collect()] == [("banda_larga", 77, 1)]


def test_reports_of_a_small_warehouse(spark, landed):
    coverage = {r.cod_ibge for r in E.municipality_coverage_gaps(spark, landed).collect()}
    assert coverage == {9000001}  # the only one without mobile rows
    footprint = {(r.service, str(r.data_referencia), r.nome_operadora): (r.municipalities, r.states, r.acessos) for r in E.operator_footprint(spark, landed).collect()}
    assert footprint["movel", "2024-01-01", "Claro"] == (1, 1, 100)  # the first row of a key is stored
    assert footprint["movel", "2024-02-01", "Vivo"] == (1, 1, 180)
    paths = {r.cod_ibge: (r.path, r.sigla_uf) for r in E.municipality_resolution_report(spark, landed).collect()}
    assert paths[3550308] == ("first", "SP") and paths[9000001] == ("second", "MT") and paths[9000002] == ("none", None)


def test_profile_of_the_month_columns(spark, landed):
    profile = {(r.archive, r.member_idx, r.canonical): (r.cells, r.nulls, r.junk, r.out_of_range) for r in E.member_quality_profile(spark, landed).collect()}
    assert profile[MOBILE_ARCHIVE, 0, "period"] == (18, 1, 1, 0)
    assert profile[BROADBAND_ARCHIVE, 1, "mes"] == (3, 0, 0, 1) and profile[BROADBAND_ARCHIVE, 1, "cod_ibge"] == (3, 0, 1, 0)


def test_shares_and_state_totals(spark, landed):
    change = {r.nome_operadora: (float(r.prev_share_pct), float(r.market_share_pct), float(r.change_pp))
              for r in E.operator_share_change(spark, landed).collect() if r.sigla_uf == "SP" and r.data_referencia.month == 2}
    assert change == {"Claro": (25, 40, 15), "Vivo": (50, 60, 10), "TIM": (25, 0, -25)}
    january = {r.sigla_uf: tuple(r)[2:] for r in E.state_service_summary(spark, landed).collect() if r.data_referencia.month == 1}
    assert january == {"SP": (400, 70, 2, 2), "RJ": (0, 6, 1, 1)}
    summed = {r.nome_operadora: (r.acessos, float(r.market_share_pct)) for r in E.market_share_summed(spark, landed).collect()
              if r.sigla_uf == "SP" and r.data_referencia.month == 1}
    assert summed == {"Claro": (150, 33.33), "Vivo": (200, 44.44), "TIM": (100, 22.22)}


def test_later_members_and_a_wider_window_add_their_keys(spark, landed, scratch):
    wide = E.backfill_window_load(spark, landed).collect()
    assert len(wide) == 12 and [r.acessos_total for r in wide if r.ano == 2019] == [9] * 4
    header, *rows = GOLDEN_MOBILE.split("\n")
    lines = line_table(spark, MOBILE_ARCHIVE, [("A_2024_Colunas.csv", f"{header}\n{rows[0]}"), ("B_2024_Colunas.csv", f"{header}\n{rows[1]}\n{rows[2]}")])
    wh, second = incremental_member_load(spark, feed(spark, GOLDEN_FEED), lines, scratch, split=1)
    assert (second.inserted, second.skipped) == (2, 2) and wh.table("fato_movel").count() == 4
