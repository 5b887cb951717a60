"""Session set-up and the shared working folder for stored tables and checkpoints."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.checkpoint.dir"
OWN_DIR_CONF = "swellkit.work.dir"


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "swellkit",
    conf: dict | None = None,
    driver_memory: str = "8g",
) -> SparkSession:
    """A session configured the way the jobs expect: UTC, adaptive execution, no UI.

    ``driver_memory`` sizes the heap of a local session, whose tasks all run in the
    driver; it has no effect on a session that already exists.
    """
    builder = SparkSession.builder.config("spark.driver.memory", driver_memory)
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return (
        builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on: UTC times and adaptive skew handling."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def _local_folder(spark: SparkSession, prefix: str) -> str:
    """A new temporary folder, for a local session only: the executors of a cluster
    would not see it."""
    master = spark.sparkContext.master
    if not re.fullmatch(r"local(\[[^\]]*\])?", master):
        raise ValueError(f"set {WORK_DIR_CONF} to a folder that all executors of {master} share")
    return tempfile.mkdtemp(prefix=prefix)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables and stream checkpoints.

    On a cluster this is the folder named by ``spark.checkpoint.dir``. Only when the
    session names none (a local test session) is a fresh folder made and used as the
    checkpoint folder too.
    """
    chosen = spark.conf.get(OWN_DIR_CONF, None)
    if not chosen:
        try:
            chosen = spark.conf.get(WORK_DIR_CONF, None)
        except Exception:
            chosen = None
    if not chosen:
        chosen = spark.sparkContext.getConf().get(WORK_DIR_CONF, None)
    if not chosen:
        chosen = _local_folder(spark, "swellkit-")
    chosen = chosen.rstrip("/")
    spark.conf.set(OWN_DIR_CONF, chosen)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(chosen, "lineage"))
    return chosen


def fingerprint(spark: SparkSession, path: str) -> str:
    """Total size and latest modification time of the files under ``path``, read
    through the Hadoop file system of the path (local, HDFS or object store); the
    path alone when it cannot be listed."""
    jvm = spark.sparkContext._jvm
    try:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        files = fs.listFiles(hpath, True)
        size, latest = 0, 0
        while files.hasNext():
            status = files.next()
            size += status.getLen()
            latest = max(latest, status.getModificationTime())
        return f"{path}:{size}:{latest}"
    except Exception:
        return path


def fresh_work_dir(spark: SparkSession, label: str) -> str:
    """Point the session's stored tables at a new sub-folder of the shared folder
    (for an isolated run such as a benchmark or a test session); a local folder is
    made only when the session names no shared folder."""
    shared = None
    try:
        shared = spark.conf.get(WORK_DIR_CONF, None)
    except Exception:
        shared = None
    shared = shared or spark.sparkContext.getConf().get(WORK_DIR_CONF, None)
    if shared:
        chosen = f"{shared.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    else:
        chosen = _local_folder(spark, f"{label}-")
    spark.conf.set(OWN_DIR_CONF, chosen)
    return work_dir(spark)


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder for one job's stored output, distinct for each set of inputs and for
    each version of their files, so replaced inputs never meet stale results or
    stream checkpoints."""
    keys = [fingerprint(spark, p) for p in inputs]
    digest = hashlib.sha1("|".join(keys).encode("utf-8")).hexdigest()[:12]
    return f"{work_dir(spark)}/{job}/{digest}"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path of any file system that Spark reads is a folder."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def resumable_dir(spark: SparkSession, job: str, table: str) -> str:
    """A folder for a job that continues where it stopped, such as a stream over
    ``table``. It stays the same while files land in a folder table; a table that is a
    single file counts as new when that file changes."""
    key = table if is_folder(spark, table) else fingerprint(spark, table)
    return f"{work_dir(spark)}/{job}/{hashlib.sha1(key.encode('utf-8')).hexdigest()[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder so a lost executor
    does not force recomputation from the raw inputs."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def stored_meanwhile(df: DataFrame) -> Iterator[DataFrame]:
    """The rows of ``df``, stored in the shared folder for the length of a ``with`` block.
    For large intermediate tables: a checkpoint would take its space until the job's folder is
    cleared. Whatever is built on the rows must be stored itself before the block ends."""
    spark = df.sparkSession
    path = f"{work_dir(spark)}/meanwhile/{uuid.uuid4().hex}"
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
