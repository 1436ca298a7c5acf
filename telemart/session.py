"""Spark session settings and the shared work folder the jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC dates, adaptive execution with skew handling.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "telemart",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the SparkContext).

    When neither is set and Spark runs in local mode (tests, single-machine use), a fresh
    folder under the system temp directory is registered as the checkpoint directory.
    On a cluster the setting must point at storage every executor can reach, so an
    unset value is an error there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="telemart-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder path under the checkpoint root (not created)."""
    return "/".join([checkpoint_root(spark), *parts, uuid.uuid4().hex])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asking the file system that owns it (without a scheme: the default one)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def folder_state(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Bytes, number of files and time of the last change of a table's folder (or single file)."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    content = fs.getContentSummary(hpath)
    return content.getLength(), content.getFileCount(), fs.getFileStatus(hpath).getModificationTime()


def materialize(df, *parts: str):
    """Write ``df`` once to a new folder under the checkpoint root and read it back.

    Cuts the lineage like ``checkpoint()`` but computes the plan a single time (an
    unpersisted reliable checkpoint computes it twice: once to count, once to save).
    """
    path = scratch_path(df.sparkSession, *(parts or ("materialized",)))
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
