"""Readers for raw feed files that are not tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_keyed_json(spark: SparkSession, path: str) -> DataFrame:
    """A feed stored as one JSON object keyed by station (possibly spread over many
    lines) read as one ``(key, payload)`` row per entry.

    Each file is one JSON document, so it is read whole by one task; parallelism
    comes from the number of files.
    """
    docs = spark.read.text(path, wholetext=True)
    entries = docs.select(F.explode(F.from_json("value", "map<string,string>")).alias("key", "payload"))
    return entries


def landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Landed text archives (plain or gzipped, e.g. ``landing/batch=*/*.txt.gz``) as
    one ``(file_name, line_no, line)`` row per line, line numbers from 0.

    A gzipped file cannot be split, so each file is read whole by one task and
    parallelism comes from the number of files; converting to this table once lets
    every later job read it in parallel.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value")
    )
    # A file ending with a newline has no further line after it.
    body = F.regexp_replace("value", "\n$", "")
    lines = files.select("file_name", F.posexplode(F.split(body, "\n")).alias("line_no", "line"))
    return lines.select("file_name", F.col("line_no").cast("int"), "line")


def storm_releases(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Yearly storm-event releases read as CSV with a header, double-quote quoting
    and doubled quotes as escapes (quoted fields may span lines), plus the file each
    row came from."""
    reader = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"')
    reader = reader.schema(schema) if schema else reader.option("inferSchema", "false")
    return reader.csv(path).withColumn("file_name", F.col("_metadata.file_name"))
