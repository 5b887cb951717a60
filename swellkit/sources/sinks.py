"""Writers for stored tables: replace or append, Parquet, CSV, JSON and partitioned
files, each followed by a read of what was written."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def store_run(df: DataFrame, folder: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a Parquet table to a new sub-folder of ``folder`` and return the stored rows.
    Results of earlier runs stay readable."""
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.partitionBy(*(partition_by or [])).parquet(path)
    stored = df.sparkSession.read.parquet(path)
    return stored.select(*df.columns)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV folder with a header row; NULL is written as an empty field
    and an empty string as a quoted empty field, so both survive a read."""
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


EMPTY_MARK = "\u0001"


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV with a header and a declared schema (no inference). An unquoted empty
    field is NULL and a quoted empty field is an empty string, as ``write_csv``
    writes them; surrounding spaces are kept."""
    df = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("mode", "FAILFAST")
        .option("emptyValue", EMPTY_MARK)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    strings = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    return df.select(
        *[
            F.when(F.col(c) == F.lit(EMPTY_MARK), F.lit("")).otherwise(F.col(c)).alias(c) if c in strings else F.col(c)
            for c in df.columns
        ]
    )


def write_partitioned(df: DataFrame, path: str, partition_col: str, fmt: str = "parquet") -> None:
    df.write.mode("overwrite").partitionBy(partition_col).format(fmt).save(path)


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet", partitioned: bool = False,
                   schema: StructType | None = None) -> None:
    """Expose stored files as a catalog table (replacing an earlier definition), with a
    declared schema if one is given."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source=fmt, schema=schema)
    if partitioned:
        spark.catalog.recoverPartitions(name)


def register_partitioned_table(spark: SparkSession, name: str, path: str, schema: str, partition_col: str) -> None:
    """Expose a partitioned Parquet folder as a catalog table with a declared schema
    and discover its partitions."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet PARTITIONED BY ({partition_col}) LOCATION '{location}'")
    spark.catalog.recoverPartitions(name)


def replace_or_append_table(df: DataFrame, name: str, mode: str = "overwrite") -> int:
    """Store a DataFrame as a named catalog table, replacing it or appending to it,
    and return the table's row count afterwards."""
    df.write.mode(mode).saveAsTable(name)
    return df.sparkSession.table(name).count()


def write_json(df: DataFrame, path: str) -> None:
    """Overwrite a folder of JSON lines; nested structs and arrays stay nested and
    NULL fields are written as JSON null."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def sql_over(spark: SparkSession, query: str, tables: dict[str, DataFrame], args: dict | None = None) -> DataFrame:
    """Run SQL text over DataFrames registered as temporary views under the given
    names, with optional named parameters (``:name`` markers)."""
    for name, frame in tables.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(query, args=args or None)
