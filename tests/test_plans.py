"""Physical plans: broadcast dimensions, map-side reduction, pruning, no Python rows."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from telemart import presets
from telemart.operators.rows import first_row_per_key
from telemart.plans import loads, series
from telemart.plans import reports as R
from telemart.plans import warehouse as W
from telemart.plans.loads import load_mobile, mobile_candidates
from telemart.plans.staging import broadband_staged_rows, service_layouts

from .builders import BROADBAND_ARCHIVE, GOLDEN_BROADBAND, GOLDEN_MOBILE, MOBILE_ARCHIVE, line_table, warehouse_with_municipalities


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def loaded(spark, scratch):
    wh = warehouse_with_municipalities(spark, scratch)
    load_mobile(spark, line_table(spark, MOBILE_ARCHIVE, [("Movel_2024_Colunas.csv", GOLDEN_MOBILE)]), wh)
    return wh


def test_reports_broadcast_dimensions_and_aggregate_map_side(spark, scratch):
    plan = plan_of(R.market_share(loaded(spark, scratch)))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert plan.count("HashAggregate") >= 2  # partial and final aggregation


def test_latest_month_filters_the_partition_column(spark, scratch):
    plan = plan_of(R.penetration_4g5g(loaded(spark, scratch)))
    assert "PartitionFilters: [isnotnull(data_referencia" in plan
    assert "Subquery" in plan


def test_fact_scan_prunes_columns(spark, scratch):
    wh = loaded(spark, scratch)
    plan = plan_of(wh.table(W.FATO_MOVEL).select("cod_ibge").where(F.col("cod_ibge") == 3550308))
    assert "ReadSchema: struct<cod_ibge:int>" in plan
    assert "PushedFilters: [IsNotNull(cod_ibge), EqualTo(cod_ibge,3550308)]" in plan


def test_first_row_per_key_limits_before_the_shuffle(spark):
    df = spark.createDataFrame([(1, i) for i in range(10)], "k int, o int")
    plan = plan_of(first_row_per_key(df, ["k"], ["o"], null_safe=True))
    assert "WindowGroupLimit" in plan


def test_staging_runs_without_python(spark, scratch):
    wh = warehouse_with_municipalities(spark, scratch)
    lines = line_table(spark, MOBILE_ARCHIVE, [("Movel_2024_Colunas.csv", GOLDEN_MOBILE)])
    plan = plan_of(mobile_candidates(lines, wh, presets.DEFAULT_YEARS, service_layouts(lines, presets.MOBILE)))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF"):
        assert python_node not in plan
    assert "BroadcastHashJoin" in plan


def test_cells_are_parsed_once(spark):
    lines = line_table(spark, BROADBAND_ARCHIVE, [("Banda_Larga_2024.csv", GOLDEN_BROADBAND)])
    plan = broadband_staged_rows(lines)._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.split("\n") if "Filter" in line]
    assert filters and not any("RLIKE" in line or "try_cast" in line for line in filters)


def test_a_months_median_is_not_computed_again_for_each_neighbour(spark, scratch):
    plan = series.suspect_counts(loaded(spark, scratch))._jdf.queryExecution().optimizedPlan().toString()
    assert "transform(near" in plan
    assert not any("transform(near" in line and "sort_array(near" in line or "array_sort" in line for line in plan.split("\n"))


def test_a_large_mobile_journal_is_dealt_out_before_it_is_unfolded(spark, scratch, monkeypatch):
    wh = warehouse_with_municipalities(spark, scratch)
    outcome = load_mobile(spark, line_table(spark, MOBILE_ARCHIVE, [("Movel_2024_Colunas.csv", GOLDEN_MOBILE)]), wh)
    whole = sorted(map(str, loads.offered_rows(wh, outcome).collect()))
    monkeypatch.setattr(loads, "MONTHS_PER_TASK", 1)
    assert loads.read_journal(wh, outcome).rdd.getNumPartitions() == outcome.offered == 10
    assert sorted(map(str, loads.offered_rows(wh, outcome).collect())) == whole


def test_first_rows_of_a_large_journal_stay_in_small_tasks(spark, scratch, monkeypatch):
    wh = warehouse_with_municipalities(spark, scratch)
    outcome = load_mobile(spark, line_table(spark, MOBILE_ARCHIVE, [("Movel_2024_Colunas.csv", GOLDEN_MOBILE)]), wh)
    monkeypatch.setattr(loads, "MONTHS_PER_TASK", 1)
    assert loads.offered_rows(wh, outcome).rdd.getNumPartitions() == outcome.offered == 10


def test_sums_of_a_large_journal_stay_in_small_tasks(spark, scratch, monkeypatch):
    wh = warehouse_with_municipalities(spark, scratch)
    members = [("Movel_2024_Colunas.csv", GOLDEN_MOBILE), ("Movel_2025_Colunas.csv", GOLDEN_MOBILE)]
    outcome = load_mobile(spark, line_table(spark, MOBILE_ARCHIVE, members), wh, on_duplicate="sum")
    journal, keys = loads.journal_lines(wh, outcome), list(W.FACT_KEYS[W.FATO_MOVEL])
    whole = sorted(map(str, loads._sum_per_key(journal, 20, keys).collect()))
    monkeypatch.setattr(loads, "MONTHS_PER_TASK", 1)
    dealt = loads._sum_per_key(journal, 20, keys)
    assert dealt.rdd.getNumPartitions() == 20
    assert sorted(map(str, dealt.collect())) == whole
