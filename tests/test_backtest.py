"""The yearly backtest of the wave forecast."""

from __future__ import annotations

from pyspark.sql import functions as F

from swellkit.forecast import backtest as BT
from swellkit.forecast import features as FE


def test_later_readings_change_no_earlier_year(spark, sf_small):
    readings = spark.read.parquet(f"{sf_small}/wave_readings.parquet")
    until = {}
    for last in (2014, 2015):
        rows = BT.backtest(readings.where(F.col("year") <= last)).collect()
        until[last] = {r.target_year: tuple(r) for r in rows}
    assert set(until[2014]) == {2013, 2014} and set(until[2015]) == {2013, 2014, 2015}
    assert all(until[2015][year] == row for year, row in until[2014].items())


def test_counts_and_baseline_match_plain_loops(spark, sf_small):
    readings = spark.read.parquet(f"{sf_small}/wave_readings.parquet").where("year <= 2014")
    months = {}
    for r in FE.monthly_features(readings.where("wave_height_m < 30")).collect():
        months.setdefault(r.location, []).append((r.year, r.month, r.avg_wave_height_m))
    errors = {}
    for rows in months.values():
        rows.sort()
        for (_, _, now), (year, _, following) in zip(rows, rows[1:]):
            errors.setdefault(year, []).append((following - now) ** 2)
    found = {r.target_year: r for r in BT.backtest(readings).collect()}
    assert sorted(found) == sorted(errors)[1:]
    for year, r in found.items():
        assert r.train_samples == sum(len(e) for y, e in errors.items() if y < year)
        assert r.test_samples == len(errors[year])
        assert abs(r.baseline_rmse - (sum(errors[year]) / len(errors[year])) ** 0.5) < 1e-9
        assert r.train_samples < 1000 or r.rmse < r.baseline_rmse


def test_one_year_or_none(spark):
    schema = "location string, year int, month int, day int, hour int, minute int, wave_height_m double, dominant_period_sec double, wind_speed_ms double"
    assert BT.backtest(spark.createDataFrame([], schema)).count() == 0
    assert BT.backtest(spark.createDataFrame([("a", 2020, m, 1, 0, 0, 1.0, 5.0, None) for m in (1, 2, 3)], schema)).count() == 0
