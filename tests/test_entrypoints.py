"""Jobs do the work that their results need, and no other."""

from __future__ import annotations

from telemart import entrypoints as E

from .builders import BROADBAND_ARCHIVE, GOLDEN_BROADBAND, GOLDEN_FEED, GOLDEN_MOBILE, MOBILE_ARCHIVE, feed, line_table


def test_municipalities_load_without_any_lines(spark, scratch):
    feed(spark, GOLDEN_FEED).write.parquet(f"{scratch}/localities.parquet")
    assert {r.cod_ibge for r in E.load_municipalities_job(spark, scratch).collect()} == {3550308, 3509502, 3304557, 9000001}


def test_reports_take_no_statistics_of_all_lines(spark, scratch):
    feed(spark, GOLDEN_FEED).write.parquet(f"{scratch}/localities.parquet")
    line_table(spark, MOBILE_ARCHIVE, [("Movel_2024_Colunas.csv", GOLDEN_MOBILE)]).write.parquet(f"{scratch}/mobile_lines.parquet")
    line_table(spark, BROADBAND_ARCHIVE, [("Banda_Larga_2024.csv", GOLDEN_BROADBAND)]).write.parquet(f"{scratch}/broadband_lines.parquet")
    before = set(E._LAYOUTS)
    assert E.municipality_coverage_gaps(spark, scratch).count() == 1  # only the made-up Vila Nova has no fact
    assert set(E._LAYOUTS) == before


def test_jobs_load_only_the_tables_they_read(spark, scratch):
    feed(spark, GOLDEN_FEED).write.parquet(f"{scratch}/localities.parquet")
    line_table(spark, MOBILE_ARCHIVE, [("Movel_2024_Colunas.csv", GOLDEN_MOBILE)]).write.parquet(f"{scratch}/mobile_lines.parquet")
    line_table(spark, BROADBAND_ARCHIVE, [("Banda_Larga_2024.csv", GOLDEN_BROADBAND)]).write.parquet(f"{scratch}/broadband_lines.parquet")
    before = set(E._LOADED)
    assert E.mobile_skipped_duplicates(spark, scratch).count() > 0
    assert E.approx_distinct_companies(spark, scratch).count() > 0
    E.orphan_fact_rows(spark, scratch).collect()
    assert set(E._LOADED) == before  # none of them needs both fact tables
