"""Session construction and shared storage locations.

Jobs that materialise tables write them below a *work root*.  On a cluster
that root must be shared storage, so it is taken from the session: the
checkpoint folder set on the SparkContext (``spark.checkpoint.dir``).  Only a
local-mode session without such a setting gets a private scratch folder, which
is also installed as its checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

WORK_ROOT_CONF = "vitrine.work.root"
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 8
COMPRESSION = "zstd"
"""Codec of stored tables.  Customer ids and prices fill most of them, and those
are texts and digits that Spark's default codec leaves nearly as long as they are."""
_FOLDER_WRITES = threading.Lock()


def build_session(app_name: str = "vitrine", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state."
                       "RocksDBStateStoreProvider"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder under which jobs write their tables and checkpoints."""
    configured = spark.conf.get(WORK_ROOT_CONF, None)
    if configured:
        return configured
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="vitrine-")
        sc.setCheckpointDir(os.path.join(root, "checkpoints"))
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    spark.conf.set(WORK_ROOT_CONF, root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the work root."""
    return os.path.join(work_root(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def write_folders(df: DataFrame, path: str, *by: str) -> None:
    """Write ``df`` as Parquet with one folder per value of ``by``, replacing any earlier copy.

    Each task keeps a file open for every folder, up to ``OPEN_FILES``, so it
    need not sort its rows by folder, which takes memory for all of them.
    """
    conf = df.sparkSession.conf
    with _FOLDER_WRITES:
        before = conf.get(OPEN_FILES_CONF)
        conf.set(OPEN_FILES_CONF, str(OPEN_FILES))
        try:
            df.write.mode("overwrite").partitionBy(*by).parquet(path, compression=COMPRESSION)
        finally:
            conf.set(OPEN_FILES_CONF, before)


def save_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet, replacing any earlier copy, and read it back.

    Reading back cuts the lineage, so later stages start from stored files.
    """
    if partition_by:
        write_folders(df, path, *partition_by)
    else:
        df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a finished write left its ``_SUCCESS`` marker in ``path``.

    The check goes through Spark's own file sources, so it works for any
    file system the session can read (local, HDFS, object stores).
    """
    try:
        spark.read.format("text").load(path.rstrip("/") + "/_SUCCESS")
    except AnalysisException:
        return False
    return True


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
