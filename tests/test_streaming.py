"""The continuous mobile load: members split across files and a restart give the batch result."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from telemart import presets
from telemart.plans import warehouse as W
from telemart.plans.loads import load_mobile
from telemart.streaming.member_stream import MemberStream, recomputed_months, refresh_market_share, start_member_stream

from .builders import MOBILE_ARCHIVE, line_table, warehouse_with_municipalities

HEADER = "Empresa;Código IBGE Município;Tecnologia Geração;Modalidade de Cobrança;2024-01;2024-02"


def test_stream_with_restart_equals_batch_load(spark, scratch):
    members = [
        (f"Movel_2024_{i}_Colunas.csv",
         "\n".join([HEADER] + [f"CLARO S.A.;3550308;4G;Pré-pago;{i}{j};{j}" for j in range(5)]
                   + [f"TIM;3509502;5G;Pós-pago;{i};{j}" for j in range(3)]))
        for i in range(3)
    ]
    lines = line_table(spark, MOBILE_ARCHIVE, members)
    sizes = spark.createDataFrame(
        [(MOBILE_ARCHIVE, i, len(text.encode()) + 1) for i, (_, text) in enumerate(members)],
        "archive string, member_idx int, size_bytes bigint",
    )
    batch = warehouse_with_municipalities(spark, f"{scratch}/batch")
    load_mobile(spark, lines, batch)

    wh = warehouse_with_municipalities(spark, f"{scratch}/stream")
    stream = MemberStream(spark, wh, presets.MOBILE, sizes, f"{scratch}/state",
                          on_loaded=refresh_market_share(wh, f"{scratch}/share"))
    landing = f"{scratch}/landing"
    # Four chunks in line order; chunk boundaries fall inside members.
    ordered = lines.withColumn("k", F.col("member_idx") * 100 + F.col("line_no"))
    bounds = [0, 4, 106, 203, 10_000]
    for c in range(4):
        part = ordered.where((F.col("k") >= bounds[c]) & (F.col("k") < bounds[c + 1])).drop("k")
        part.coalesce(1).write.parquet(f"{landing}/chunk_{c}")
        time.sleep(1.0)
        if c == 1:
            start_member_stream(stream, landing + "/*", f"{scratch}/ckpt", max_files_per_trigger=1).awaitTermination()
    start_member_stream(stream, landing + "/*", f"{scratch}/ckpt", max_files_per_trigger=1).awaitTermination()

    cols = ["data_referencia", "id_operadora", "cod_ibge", "acessos_total", "fonte_arquivo"]
    got = sorted(tuple(r) for r in wh.table(W.FATO_MOVEL).select(*cols).collect())
    want = sorted(tuple(r) for r in batch.table(W.FATO_MOVEL).select(*cols).collect())
    assert got == want
    share = spark.read.parquet(f"{scratch}/share").select("data_referencia", "sigla_uf", "nome_operadora", "acessos")
    assert share.count() == 4
    loads = wh.table(W.ETL_LOG).where(F.col("tabela_destino") == W.FATO_MOVEL).count()
    assert loads >= 2


def test_a_crash_between_load_and_log_neither_loses_nor_repeats_months(spark, scratch):
    texts = [HEADER + "\n" + rows for rows in ("TIM;3550308;4G;x;1;2\nTIM;1;4G;x;1;2", "TIM;3550308;4G;x;7;7\nVivo;3550308;4G;x;;3", "TIM;3550308;4G;x;7;7")]
    lines = line_table(spark, MOBILE_ARCHIVE, [(f"M_{i}_2024_Colunas.csv", text) for i, text in enumerate(texts)])
    sizes = spark.createDataFrame([(MOBILE_ARCHIVE, i, len(t.encode()) + 1) for i, t in enumerate(texts)], "archive string, member_idx int, size_bytes bigint")
    wh = warehouse_with_municipalities(spark, f"{scratch}/warehouse")
    refresh, crashes = refresh_market_share(wh, f"{scratch}/share"), [True, False, False]

    def flaky(outcome):
        if crashes.pop(0):
            raise RuntimeError("made up: the stream stops after the load")
        refresh(outcome)

    stream = MemberStream(spark, wh, presets.MOBILE, sizes, f"{scratch}/state", on_loaded=flaky)
    first, rest = lines.where("member_idx = 0"), lines.where("member_idx > 0")
    with pytest.raises(RuntimeError):
        stream.process(first, 0)
    stream.process(first, 0)
    stream.process(rest, 1)
    months = sorted((r.member_idx, str(r.data_referencia), r.inserted, r.batch_id) for r in recomputed_months(spark, f"{scratch}/share").collect())
    assert months == [(0, "2024-01-01", 1, 0), (0, "2024-02-01", 1, 0), (1, "2024-01-01", 1, 1), (1, "2024-02-01", 1, 1)]
