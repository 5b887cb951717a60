"""Reading the stored input tables and guarding broadcasts by a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swellkit.settings import DEFAULTS, Settings


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One stored Parquet table of the input folder."""
    return spark.read.parquet(table_path(base_dir, name))


_SIZE_CHECKS: dict = {}


def _check_key(df: DataFrame, limit: int):
    """Canonical plan plus the size and modification time of every input file; None
    when the plan reads no files (its content cannot be versioned)."""
    files = df.inputFiles()
    if not files:
        return None
    spark = df.sparkSession
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jvm = spark.sparkContext._jvm
    versions = []
    for f in sorted(files):
        path = jvm.org.apache.hadoop.fs.Path(f)
        status = path.getFileSystem(conf).getFileStatus(path)
        versions.append((f, status.getLen(), status.getModificationTime()))
    return (spark.sparkContext.applicationId, df.semanticHash(), tuple(versions), limit)


def bounded_broadcast(df: DataFrame, max_rows: int | None = None, settings: Settings = DEFAULTS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    Above the bound the DataFrame is returned unchanged and the planner falls back
    to a shuffled join, so a dimension that grows never overwhelms the executors.
    The outcome is remembered for the same plan over the same file versions, so an
    unchanged dimension is counted once per application.
    """
    limit = settings.broadcast_row_limit if max_rows is None else max_rows
    try:
        key = _check_key(df, limit)
    except Exception:
        key = None
    small = _SIZE_CHECKS.get(key) if key is not None else None
    if small is None:
        small = df.limit(limit + 1).count() <= limit
        if key is not None:
            _SIZE_CHECKS[key] = small
    return F.broadcast(df) if small else df


def stations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stations")


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "wave_readings")


def quake_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "quake_events")
