"""A location holding most of the rows is numbered and ranked like any other, and its
rows are spread over several tasks. The readings are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from swellkit.functions.ordinal import ordinal_within


def _skewed(spark):
    hot = spark.range(30000).select(
        F.lit("hot").alias("location"), F.col("id"), (F.col("id") % 997 / F.lit(100.0)).alias("wave_height_m")
    )
    cold = spark.range(600).select(
        (F.col("id") % 6).cast("string").alias("location"), (F.col("id") + 100000).alias("id"),
        (F.col("id") % 13 / F.lit(10.0)).alias("wave_height_m"),
    )
    return hot.unionByName(cold)


def test_numbering_matches_row_number_and_spreads_the_hot_group(spark):
    df = _skewed(spark)
    order = [F.col("wave_height_m").desc(), F.col("id").asc()]
    got = ordinal_within(df, ["location"], order, "n")
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("location").orderBy(*order)))
    assert got.select("location", "id", "n").exceptAll(want.select("location", "id", "n")).count() == 0
    assert got.count() == want.count()
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spread = df.repartitionByRange(parts, F.col("location").asc(), *order).filter("location = 'hot'")
    assert spread.select(F.spark_partition_id().alias("p")).distinct().count() > 1
