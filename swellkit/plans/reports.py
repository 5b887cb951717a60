"""Named SQL reports over the stored star schema."""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from swellkit.plans.report_texts import STANDARD_REPORTS
from swellkit.plans.warehouse import star_schema_build
from swellkit.session import job_dir
from swellkit.sources.versions import VersionedTables


def _stored(spark: SparkSession, base_dir: str) -> VersionedTables:
    return VersionedTables(spark, job_dir(spark, "reports", base_dir))


def sql_reports(spark: SparkSession, base_dir: str, reports: Mapping[str, str] = STANDARD_REPORTS) -> DataFrame:
    """Run SQL texts that read the star schema's tables by name, store each result under its
    report's name, and return the rows that each has. A report's new result replaces the old one
    once it is complete; one that fails leaves the old one in place."""
    star_schema_build(spark, base_dir)
    tables = _stored(spark, base_dir)
    counts = []
    for name, text in reports.items():
        path = tables.replace(quote(name, safe=""), spark.sql(text))
        tables.commit()
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "report string, row_count bigint")


def stored_report(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The latest result of a report."""
    return spark.read.parquet(_stored(spark, base_dir).path_of(quote(name, safe="")))
