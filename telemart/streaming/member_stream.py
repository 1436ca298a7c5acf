"""Continuous loads: CSV lines land as files in order; complete members load as they finish.

A landing folder receives Parquet files of lines (``archive, member_idx, member, line_no,
line``) in (archive, member, line) order. A file source streams them, and each
micro-batch (``foreachBatch``):

1. buffers its lines in the state folder, partitioned by member and batch (a replayed
   batch overwrites its own partitions, so nothing is buffered twice);
2. adds its byte counts to those of the members still open, kept per batch; a member is complete once the
   bytes received (line lengths plus one newline each) reach its size in the archive
   listing;
3. loads the lines of newly completed members with the batch load (staging, validation,
   first row per key, anti join against stored keys, quarantine, one audit row);
4. calls ``on_loaded`` and then records those members as loaded.

Members complete in arrival order, so first-row-wins across micro-batches equals the
batch result. If a micro-batch fails after step 3, its replay loads the same members
again and the anti join skips every stored key (mobile keys have no NULL part; the
broadband stream compares keys NULL-safely), so no fact is written twice. Progress
lives in the stream checkpoint plus the state folder, both on shared storage.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telemart import presets
from telemart.operators.joins import bounded_broadcast
from telemart.plans import warehouse as W
from telemart.plans.loads import LoadOutcome, load_broadband, load_mobile, offered_rows
from telemart.session import path_exists

LINE_SCHEMA = "archive string, member_idx int, member string, line_no bigint, line string"
PROGRESS_SCHEMA = "archive string, member_idx int, bytes long"


@dataclass
class MemberStream:
    """Settings of one continuous member load."""

    spark: SparkSession
    wh: W.Warehouse
    service: str
    members: DataFrame
    state_dir: str
    years: tuple[int, int] = presets.DEFAULT_YEARS
    on_loaded: Callable[[LoadOutcome], None] | None = None

    @property
    def pending(self) -> str:
        return f"{self.state_dir}/pending"

    @property
    def progress(self) -> str:
        return f"{self.state_dir}/progress"

    @property
    def loaded(self) -> str:
        return f"{self.state_dir}/loaded"

    def _read(self, path: str, schema: str) -> DataFrame:
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _totals_before(self, batch_id: int) -> DataFrame:
        """Bytes received per open member, as the last batch before this one left them."""
        paths = (f"{self.progress}/{earlier}" for earlier in range(batch_id - 1, -1, -1))
        last = next((path for path in paths if path_exists(self.spark, path)), None)
        return self._read(last, PROGRESS_SCHEMA) if last else self.spark.createDataFrame([], PROGRESS_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch of landed lines."""
        batch = batch.withColumn("batch_id", F.lit(batch_id))
        (batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id", "archive", "member_idx").parquet(self.pending))
        keys = ["archive", "member_idx"]
        received = batch.groupBy(*keys).agg(F.sum(F.octet_length("line") + 1).alias("bytes"))
        loaded = self._read(self.loaded, "archive string, member_idx int, batch_id long").select(*keys)
        # The last batch's totals hold all that came before, so the work doesn't grow with the age of the stream.
        still_open = self._totals_before(batch_id).join(loaded, keys, "left_anti")
        totals = still_open.unionByName(received).groupBy(*keys).agg(F.sum("bytes").alias("bytes"))
        totals.write.mode("overwrite").parquet(f"{self.progress}/{batch_id}")

        sizes = self.members.select("archive", F.col("member_idx").cast("int").alias("member_idx"), "size_bytes")
        complete = (
            self.spark.read.schema(PROGRESS_SCHEMA).parquet(f"{self.progress}/{batch_id}").join(sizes, keys, "inner")
            .where(F.col("bytes") >= F.col("size_bytes"))
            .join(loaded, keys, "left_anti")
            .select(*keys)
            .checkpoint(eager=True)
        )
        if complete.isEmpty():
            return
        # Spark reads only the buffered partitions of these members, but looks for them only if their side has a filter.
        lines = self._read(self.pending, LINE_SCHEMA + ", batch_id long").join(
            bounded_broadcast(complete.where("member_idx >= 0")), keys, "left_semi"
        ).drop("batch_id")
        if self.service == presets.MOBILE:
            outcome = load_mobile(self.spark, lines, self.wh, self.years)
        else:
            outcome = load_broadband(self.spark, lines, self.wh, self.years, null_safe=True)
        outcome.batch_id = batch_id
        if self.on_loaded is not None:
            self.on_loaded(outcome)
        complete.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(self.loaded)


def start_member_stream(
    stream: MemberStream,
    landing_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start streaming ``landing_dir`` into the warehouse.

    ``available_now`` processes what has landed and stops (rerun to continue, from the
    same checkpoint); otherwise the query triggers every ``processing_time``.
    """
    reader = stream.spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = reader.parquet(landing_dir)
    writer = source.writeStream.foreachBatch(stream.process).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _log_path(result_path: str) -> str:
    return f"{result_path.rstrip('/')}_months"


def recomputed_months(spark: SparkSession, result_path: str) -> DataFrame:
    """``archive, member_idx, data_referencia, inserted, batch_id``: months of the market-share table that a member's new facts changed."""
    schema = "archive string, member_idx int, data_referencia date, inserted long, batch_id long"
    path = _log_path(result_path)
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def refresh_market_share(wh: W.Warehouse, result_path: str) -> Callable[[LoadOutcome], None]:
    """A callback that keeps a market-share result table current after each mobile load.

    Only the months of facts stored since the last refresh are recomputed and replaced (dynamic
    partition overwrite of the month-partitioned result). The last fact id that the result reflects is
    kept beside it, so a refresh lost between a load and its end is made up when the micro-batch is
    replayed, even though the replay adds no facts.

    ``recomputed_months`` tells which member made the callback recompute which month.
    """
    from telemart.plans.reports import market_share

    spark, seen_path = wh.spark, f"{result_path.rstrip('/')}_seen"
    keys = list(W.FACT_KEYS[W.FATO_MOVEL])

    def refresh(outcome: LoadOutcome) -> None:
        seen = -1
        if path_exists(spark, seen_path):
            seen = spark.read.schema("last_id long").parquet(seen_path).agg(F.max("last_id")).first()[0]
        facts = wh.table(W.FATO_MOVEL)
        new = facts.where(F.col("id") > seen)
        last = new.agg(F.max("id")).first()[0]
        if last is None:
            return
        months = facts.join(bounded_broadcast(new.select("data_referencia").distinct()), "data_referencia", "left_semi")
        (market_share(wh, facts=months).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("data_referencia").parquet(result_path))
        # The journal says which member each stored row came from. A replay finds the same rows and replaces its own partition.
        inserted = offered_rows(wh, outcome).join(new.select(keys), keys, "left_semi")
        (inserted.groupBy("archive", "member_idx", "data_referencia").agg(F.count("*").alias("inserted"))
         .withColumn("batch_id", F.lit(outcome.batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(_log_path(result_path)))
        spark.createDataFrame([(last,)], "last_id long").write.mode("append").parquet(seen_path)

    return refresh
