"""Samples in hash order are those of a full sort."""

from __future__ import annotations

from pyspark.sql import functions as F

from swellkit.llm.totals import first_by_hash


def test_sample_is_the_start_of_the_hash_order(spark):
    rows, order = spark.range(20_000), F.xxhash64("id")
    for size in (100, 6_000, 30_000):
        assert first_by_hash(rows, order, size).collect() == rows.orderBy(order).limit(size).collect()
    assert first_by_hash(rows.limit(0), order, 10).count() == 0
