"""Session helpers: building a session and finding shared storage."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "climetrics",
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    Adaptive execution stays on so that shuffle partitions are coalesced and
    skewed partitions split at run time; the session time zone is UTC so that
    dates never shift; streaming state lives in RocksDB (the live daily
    aggregates keep one entry per zone and day).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        # Only takes effect when this call starts the JVM (in local mode the executors share its heap).
        builder = builder.config("spark.driver.memory", driver_memory)
    return builder.getOrCreate()


# Folder of each local session that was started without a shared one, by application.
_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their intermediate and output tables below it. When the
    setting is absent and the session runs in local mode, a fresh folder is
    created and kept for the session (one machine is the whole cluster then); on a
    cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        app = spark.sparkContext.applicationId
        root = _LOCAL_ROOTS.get(app) or _LOCAL_ROOTS.setdefault(app, tempfile.mkdtemp(prefix="climetrics-"))
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder name, unique to this call, below the shared root."""
    return f"{shared_root(spark)}/climetrics/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small intermediate once and cut its lineage (reliable checkpoint in the shared folder).

    Used for inputs that several branches of one job read, such as a zone's
    annual series, so the station rows behind them are not scanned again.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system Spark writes to."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none where it doesn't exist."""
    fs, hpath = _hadoop_path(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(hpath) if entry.isDirectory()] if fs.exists(hpath) else []


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a single file on the file system Spark reads from."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath) and not fs.getFileStatus(hpath).isDirectory())


def write_completed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, os.path.join(path, "_SUCCESS"))
