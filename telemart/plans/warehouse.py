"""Warehouse storage: path-based Parquet tables with explicit schemas, seeds and audit.

Tables live under one location (any Hadoop-compatible URI). Facts are partitioned by
``data_referencia`` so month filters prune files; every read uses the declared schema,
so an empty table reads as an empty DataFrame. Parquet has no keys or constraints: the
loads enforce them (validation, first row per key, anti-join against stored keys).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemart import presets
from telemart.session import path_exists

DIM_REGIOES = "dim_regioes"
DIM_ESTADOS = "dim_estados"
DIM_MUNICIPIOS = "dim_municipios"
DIM_OPERADORAS = "dim_operadoras"
FATO_MOVEL = "fato_movel"
FATO_BANDA_LARGA = "fato_banda_larga"
ETL_LOG = "etl_log"
QUARANTINE_MUNICIPIOS = "quarentena_municipios"
QUARANTINE_MOVEL = "quarentena_movel"
QUARANTINE_BANDA_LARGA = "quarentena_banda_larga"
MEMBER_FAILURES = "falhas_membros"
ID_SEQUENCES = "sequencias_id"
REFRESHES = "execucoes"
FACT_VERSIONS = "historico_fatos"

_FACT_HEAD = (
    "id long, ano short, mes short, data_referencia date, id_operadora short, cod_ibge int, "
    "acessos_total int, "
)
_FACT_TAIL = ", inserido_em timestamp, fonte_arquivo string"

SCHEMAS: dict[str, str] = {
    DIM_REGIOES: "id_regiao short, nome_regiao string",
    DIM_ESTADOS: "id_estado short, sigla_uf string, nome_estado string, id_regiao short",
    DIM_MUNICIPIOS: "cod_ibge int, nome_municipio string, sigla_uf string, capital boolean",
    DIM_OPERADORAS: (
        "id_operadora short, nome_operadora string, grupo_economico string, "
        "tipo_operadora string, ativa boolean"
    ),
    FATO_MOVEL: _FACT_HEAD + (
        "acessos_prepago int, acessos_pospago int, acessos_2g int, acessos_3g int, "
        "acessos_4g int, acessos_5g int"
    ) + _FACT_TAIL,
    FATO_BANDA_LARGA: _FACT_HEAD + (
        "velocidade_contratada string, tecnologia string, acessos_fibra int, acessos_cabo int, "
        "acessos_xdsl int, acessos_radio int, acessos_satelite int"
    ) + _FACT_TAIL,
    ETL_LOG: (
        "id long, tabela_destino string, arquivo_origem string, data_referencia date, "
        "status string, linhas_inseridas long, linhas_ignoradas long, linhas_erro long, "
        "mensagem_erro string, executado_em timestamp"
    ),
    QUARANTINE_MUNICIPIOS: (
        "cod_ibge long, nome_municipio string, sigla_uf string, capital boolean, "
        "reasons array<string>, run_id string, rejeitado_em timestamp"
    ),
    QUARANTINE_MOVEL: (
        "archive string, member_idx int, line_no long, period_pos int, cod_ibge long, mes long, "
        "acessos_total long, reasons array<string>, run_id string, rejeitado_em timestamp"
    ),
    QUARANTINE_BANDA_LARGA: (
        "archive string, member_idx int, data_referencia date, operator string, cod_ibge long, "
        "tecnologia string, velocidade_contratada string, acessos_total long, "
        "reasons array<string>, run_id string, rejeitado_em timestamp"
    ),
    MEMBER_FAILURES: (
        "archive string, member_idx int, member string, service string, reason string, "
        "run_id string, registrado_em timestamp"
    ),
    ID_SEQUENCES: "tabela string, first_id long, last_id long, run_id string",
    REFRESHES: "execucao long, entregue date, tabela string, run_id string",
    FACT_VERSIONS: (
        "tabela string, data_referencia date, id_operadora short, cod_ibge int, velocidade_contratada string, tecnologia string, "
        "version int, execucao long, valid_from date, acessos_total int, acessos_prepago int, acessos_pospago int, acessos_2g int, "
        "acessos_3g int, acessos_4g int, acessos_5g int, acessos_fibra int, acessos_cabo int, acessos_xdsl int, acessos_radio int, "
        "acessos_satelite int"
    ),
}

PARTITIONS = {FATO_MOVEL: ["data_referencia"], FATO_BANDA_LARGA: ["data_referencia"]}

FACT_KEYS = {
    FATO_MOVEL: ("data_referencia", "id_operadora", "cod_ibge"),
    FATO_BANDA_LARGA: ("data_referencia", "id_operadora", "cod_ibge", "velocidade_contratada", "tecnologia"),
}

STATUS_OK, STATUS_PARTIAL, STATUS_ERROR = "sucesso", "parcial", "erro"


def schema_of(name: str) -> T.StructType:
    return T._parse_datatype_string(SCHEMAS[name])


def _seed_frames(spark: SparkSession) -> dict[str, DataFrame]:
    states = [(i + 1, s, n, r) for i, (s, n, r) in enumerate(presets.STATE_SEED)]
    operators = [(i, n, g, t, True) for i, n, g, t in presets.OPERATOR_SEED]
    return {
        DIM_REGIOES: spark.createDataFrame(list(presets.REGION_SEED), schema_of(DIM_REGIOES)),
        DIM_ESTADOS: spark.createDataFrame(states, schema_of(DIM_ESTADOS)),
        DIM_OPERADORAS: spark.createDataFrame(operators, schema_of(DIM_OPERADORAS)),
    }


@dataclass
class Warehouse:
    """A warehouse at ``location``: table paths, typed reads, appends and the audit log."""

    spark: SparkSession
    location: str

    def path(self, name: str) -> str:
        return f"{self.location.rstrip('/')}/{name}"

    def exists(self) -> bool:
        return all(path_exists(self.spark, self.path(n)) for n in SCHEMAS)

    def init(self) -> Warehouse:
        """Create missing tables; seed regions, states and operators. Idempotent."""
        seeds = _seed_frames(self.spark)
        for name in SCHEMAS:
            if path_exists(self.spark, self.path(name)):
                continue
            df = seeds.get(name) or self.spark.createDataFrame([], schema_of(name))
            writer = df.coalesce(1).write.mode("errorifexists")
            if name in PARTITIONS:
                writer = writer.partitionBy(*PARTITIONS[name])
            writer.parquet(self.path(name))
        return self

    def table(self, name: str) -> DataFrame:
        schema = schema_of(name)
        df = self.spark.read.schema(schema).parquet(self.path(name))
        return df.select(*schema.fieldNames())

    def append(
        self,
        df: DataFrame,
        name: str,
        sort_by: tuple[str, ...] = (),
        id_start: int | None = None,
        observe=None,
    ) -> None:
        """Append rows (cast to the table schema).

        Partitioned tables are rebalanced on their partition columns first (adaptive
        execution splits large months and merges small ones), so each month gets a few
        well-sized files instead of one file per task; rows are sorted within files by
        ``sort_by`` for tight Parquet statistics. With ``id_start`` the ``id`` column is
        assigned here, in the writing stage (``id_start + monotonically_increasing_id()``):
        a retried write task rewrites its whole file, so ids stay unique. ``observe``
        wraps the final DataFrame (to gather metrics while writing).
        """
        schema = schema_of(name)
        parts = PARTITIONS.get(name)
        out = df
        if parts:
            out = out.hint("rebalance", *parts).sortWithinPartitions(*parts, *sort_by)
        if id_start is not None:
            out = out.withColumn("id", F.lit(id_start) + F.monotonically_increasing_id())
        out = out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        if observe is not None:
            out = observe(out)
        writer = out.write.mode("append")
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(self.path(name))

    def staging_path(self, table: str, run_id: str) -> str:
        """Folder of one load's staged candidate rows (kept as the load's journal)."""
        return self.path(f"_loads/{table}/run_id={run_id}")

    def next_id(self, table: str) -> int:
        """First unused surrogate id of ``table`` (from the small id-sequence table).

        Each append records a reservation (``last_id`` NULL) before writing and the last
        id after. A reservation without a completion means an append died midway; then
        the stored ids themselves are scanned, so no id is handed out twice.
        """
        seq = self.table(ID_SEQUENCES).where(F.col("tabela") == table)
        row = seq.agg(
            F.max("last_id").alias("last"),
            F.count_distinct(F.when(F.col("last_id").isNull(), F.col("run_id"))).alias("reserved"),
            F.count_distinct(F.when(F.col("last_id").isNotNull(), F.col("run_id"))).alias("completed"),
        ).first()
        last = row["last"]
        if row["reserved"] > row["completed"]:
            stored = self.table(table).agg(F.max("id")).first()[0]
            last = max(v for v in (last, stored, 0) if v is not None)
        return 1 if last is None else int(last) + 1

    def reserve_ids(self, table: str, run_id: str) -> None:
        row = [(table, None, None, run_id)]
        self.append(self.spark.createDataFrame(row, schema_of(ID_SEQUENCES)), ID_SEQUENCES)

    def record_ids(self, table: str, first_id: int | None, last_id: int, run_id: str) -> None:
        """Record the ids a load gave out (``first_id`` NULL if none), so that the next ones come after ``last_id``."""
        row = [(table, first_id, int(last_id), run_id)]
        self.append(self.spark.createDataFrame(row, schema_of(ID_SEQUENCES)), ID_SEQUENCES)

    def log(
        self,
        table: str,
        source: str,
        status: str,
        inserted: int,
        skipped: int,
        rejected: int,
        message: str | None = None,
        run_id: str | None = None,
    ) -> None:
        """Append one audit row (``data_referencia`` stays NULL: a load spans months)."""
        log_id = self.next_id(ETL_LOG)
        row = [(log_id, table, source, None, status, inserted, skipped, rejected, message, None)]
        df = self.spark.createDataFrame(row, schema_of(ETL_LOG)).withColumn(
            "executado_em", F.current_timestamp()
        )
        self.append(df, ETL_LOG)
        self.record_ids(ETL_LOG, log_id, log_id, run_id or uuid.uuid4().hex)


def open_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """Open the warehouse at ``location``, creating and seeding it when needed."""
    return Warehouse(spark, location).init()
