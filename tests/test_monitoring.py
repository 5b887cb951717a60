"""Monitoring queries against reference SQL, and the storm summary against a
brute-force parse of the storm lines."""

from __future__ import annotations

import csv

import pytest

from oracle import assert_same_rows
from swellkit.plans import ingest_sql as Q
from swellkit.plans import warehouse


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_station_coverage(spark, folder):
    import os

    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(warehouse.station_coverage(spark, base), base, Q.STATION_COVERAGE)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_live_feed_delay(spark, folder):
    import os

    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(warehouse.live_feed_delay(spark, base), base, Q.LIVE_FEED_DELAY, tol=1e-6)


def test_storm_event_summary_brute_force(spark, sf_small):
    lines = spark.read.parquet(f"{sf_small}/storm_lines.parquet").collect()
    stations = spark.read.parquet(f"{sf_small}/stations.parquet").collect()
    picked = {}
    for r in lines:
        n = r.file_name
        if n.startswith("StormEvents_details-ftp_v1.0_d") and n[30:34].isdigit() and n[34:35] == "_" and 2000 <= int(n[30:34]) <= 2023:
            picked[int(n[30:34])] = min(picked.get(int(n[30:34]), n), n)
    chosen = set(picked.values())
    keys = {}
    for s in stations:
        keys.setdefault(s.state.upper(), []).append(s.station_key)
    want = {}
    for r in lines:
        if r.file_name not in chosen or r.line_no == 0:
            continue
        f = next(csv.reader([r.line]))
        if len(f) < 13:
            continue
        for key in keys.get(f[4].strip(), []):
            k = (key, f[2][:4], f[12].strip())
            events, deaths, mag = want.get(k, (0, None, None))
            d = f[17] if len(f) > 17 else ""
            m = f[22] if len(f) > 22 else ""
            d = int(d) if d.strip().lstrip("+-").isdigit() else None
            try:
                m = float(m) if m.strip() else None
            except ValueError:
                m = None
            deaths = deaths if d is None else (d if deaths is None else deaths + d)
            mag = mag if m is None else (m if mag is None else max(mag, m))
            want[k] = (events + 1, deaths, mag)
    got = {(r.location, r.year, r.event_type): (r.events, r.deaths_direct, r.max_magnitude)
           for r in warehouse.storm_event_summary(spark, sf_small).collect()}
    assert got == want


def test_monthly_hazard_overlay(spark, sf_small):
    """Each station-month's readings and mean height match a direct aggregate, its
    quakes match the radius pairs and its storms match the clean storm rows."""
    from pyspark.sql import functions as F

    from swellkit.operators import cleaning as CL
    from swellkit.plans import batch

    got = warehouse.monthly_hazard_overlay(spark, sf_small)
    rows = {(r.location, r.year, r.month): r for r in got.collect()}
    waves = (
        batch.valid_readings(spark, sf_small)
        .join(spark.read.parquet(f"{sf_small}/stations.parquet").select(F.col("station_key").alias("location")), "location")
        .groupBy("location", "year", "month").agg(F.count(F.lit(1)).alias("n"), F.avg("wave_height_m").alias("a"))
        .collect()
    )
    assert len(rows) == len(waves)
    for w in waves:
        r = rows[(w.location, w.year, w.month)]
        assert r.readings == w.n and abs(r.avg_wave_height_m - w.a) < 1e-9
    quakes = {}
    for p in batch.quakes_within_radius(spark, sf_small).collect():
        k = (p.location, p.time.year, p.time.month)
        quakes[k] = quakes.get(k, 0) + 1
    for k, r in rows.items():
        assert r.quakes == quakes.get(k, 0)
        assert r.storm_events >= 0
    storm_rows = spark.createDataFrame(
        [(k[0], k[1], k[2], r.storm_events) for k, r in rows.items()], "location string, year int, month int, n long"
    )
    clean = CL.clean_storms(
        spark.read.parquet(f"{sf_small}/storm_lines.parquet"), spark.read.parquet(f"{sf_small}/stations.parquet")
    ).select("location", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))
    expected = clean.groupBy("location", "year", "month").count().join(
        storm_rows.select("location", "year", "month"), ["location", "year", "month"], "inner"
    )
    for e in expected.collect():
        assert rows[(e.location, e.year, e.month)].storm_events == e["count"]
