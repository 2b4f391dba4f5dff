"""Spark session settings and the shared folders a job writes into.

Jobs never invent storage locations on their own: lineage is cut with
``checkpoint()`` under the cluster's ``spark.checkpoint.dir`` and tables are
written under ``spark.mensa.output.dir`` (by default a folder inside the checkpoint
directory).  Only a local session without a configured checkpoint directory
gets a fresh private folder, which is what tests and laptops use.
"""

from __future__ import annotations

import gc
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.mensa.output.dir"
CIPHER_KEY_CONF = "spark.mensa.cost.secret.key"

# Folders that this process named for its own tables.
_MADE: set[str] = set()


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "mensa", extra: dict | None = None) -> SparkSession:
    """Session with the settings every job assumes.

    ANSI mode stays on (division by zero raises, so every ratio is guarded),
    the session time zone is pinned so wall-clock timestamps keep their hour,
    AQE re-plans joins and partition counts at run time, and skewed join
    partitions are split.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def is_local(spark: SparkSession) -> bool:
    """Whether driver and executors share one process, and so one machine."""
    return spark.sparkContext.master.split("[")[0] == "local"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    A local session without one gets a new private folder; a cluster session
    without one is a configuration error, because a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir()
    if not is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="mensa-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables (``spark.mensa.output.dir``)."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    root = checkpoint_dir(spark).rstrip("/") + "/mensa-tables"
    spark.conf.set(OUTPUT_DIR_CONF, root)
    return root


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh location for one written table; nothing existing is reused."""
    path = f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"
    _MADE.add(path)
    return path


def table_path(spark: SparkSession, name: str, source: str) -> str:
    """A stable location for a table that repeated runs over the same ``source`` folder merge into."""
    return f"{output_root(spark)}/lasting/{name}/{uuid.uuid5(uuid.NAMESPACE_URL, source.rstrip('/')).hex}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this session got from ``new_output_path`` and no longer needs."""
    if path not in _MADE:
        raise ValueError(f"not a folder of this session: {path}")
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
    _MADE.discard(path)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps.

    It does so once the driver's garbage collector finds them unused, which may
    take long on a quiet driver while executors' disks fill up."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


__all__ = [
    "build_session", "checkpoint_dir", "output_root", "new_output_path",
    "table_path", "exists", "remove_own_folder", "free_shuffles", "OUTPUT_DIR_CONF", "CIPHER_KEY_CONF",
]

