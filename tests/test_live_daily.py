"""Stored daily wave conditions follow the live stream, however its rows are split."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from oracle import assert_same_rows
from swellkit.streaming import daily
from swellkit.streaming.jobs_sql import LIVE_DAILY_WAVES

ENVELOPES = "seq_no long, arrival_ts timestamp, data string"


def envelope(seq: int, minute: int, height, day: int = 1, location: str = "north_beach") -> tuple:
    """A made-up delivery: its data depends on the arguments, not on its number."""
    data = {"location": location, "buoy_id": "b", "timestamp": f"2024-06-{day:02}T10:00:00", "reading": {"wave_height_m": height}}
    return seq, dt.datetime(2024, 7, 1, 0, minute), json.dumps(data)


@pytest.fixture(scope="module")
def keys(spark):
    return spark.createDataFrame([("north_beach",), ("cove",)], "station_key string")


def test_stream_stops_and_resumes(spark, sf_small, tmp_path):
    table = spark.read.parquet(f"{sf_small}/live_envelopes.parquet")
    spark.read.parquet(f"{sf_small}/stations.parquet").coalesce(1).write.parquet(f"{tmp_path}/stations.parquet")
    for part in range(2):
        table.where(f"hash(arrival_ts) % 2 {'=' if part else '<>'} 0").coalesce(1).write.mode("append").parquet(f"{tmp_path}/live_envelopes.parquet")
        found = daily.live_daily_waves(spark, str(tmp_path))
    assert_same_rows(found, sf_small, LIVE_DAILY_WAVES)


def test_odd_rows(spark, odd_dir):
    assert_same_rows(daily.live_daily_waves(spark, odd_dir), odd_dir, LIVE_DAILY_WAVES)
