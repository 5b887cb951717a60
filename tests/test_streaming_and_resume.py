"""Restarts of streaming jobs and reruns of the storm load add no rows; envelopes
parse to the readings they wrap."""

from __future__ import annotations

import csv
import json

from pyspark.sql import functions as F

from swellkit.plans import ingest


def test_storm_load_rerun_and_brute_force(spark, sf_small):
    first = ingest.storm_ingest(spark, sf_small)
    n = first.count()
    assert ingest.storm_ingest(spark, sf_small).count() == n
    lines = spark.read.parquet(f"{sf_small}/storm_lines.parquet").collect()
    stations = spark.read.parquet(f"{sf_small}/stations.parquet").collect()
    picked = {}
    for r in lines:
        name = r.file_name
        if name.startswith("StormEvents_details-ftp_v1.0_d") and name[30:34].isdigit() and name[34:35] == "_":
            year = int(name[30:34])
            if 2000 <= year <= 2023:
                picked[year] = min(picked.get(year, name), name)
    chosen = set(picked.values())
    by_state = {}
    for s in stations:
        by_state.setdefault(s.state.upper(), []).append(s.station_key)
    expected = 0
    for r in lines:
        if r.file_name not in chosen or r.line_no == 0:
            continue
        fields = next(csv.reader([r.line], quotechar='"', doublequote=True))
        if len(fields) < 13:
            continue
        expected += len(by_state.get(fields[4].strip(), []))
    assert n == expected
    assert first.filter(F.col("location").isNull()).count() == 0
