"""Named processed tables, the hazard comparison and the evaluation report."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from swellkit.operators import monitoring
from swellkit.plans import forecast, ingest, warehouse


def test_tables_are_replaced_or_appended(spark, sf_tiny):
    first = {r.table_name: r for r in warehouse.processed_tables_load(spark, sf_tiny).collect()}
    assert len(first) == 5
    assert all(r.loaded_rows == r.row_count for r in first.values())
    added = {r.table_name: r for r in warehouse.processed_tables_load(spark, sf_tiny, "append").collect()}
    assert all(added[t].row_count == 2 * first[t].row_count for t in first)
    again = {r.table_name: r for r in warehouse.processed_tables_load(spark, sf_tiny).collect()}
    assert again == first


def test_an_earlier_result_stays_readable(spark, sf_tiny):
    first = ingest.buoy_archive_clean(spark, sf_tiny)
    n = first.count()
    ingest.buoy_archive_clean(spark, sf_tiny)
    assert first.count() == n


def test_hazard_groups(spark):
    # Station, months and events made up for the test.
    readings = spark.createDataFrame(
        [("a", 2020, 1, 1.0), ("a", 2020, 1, 3.0), ("a", 2020, 2, 5.0), ("a", 2020, 3, 4.0), ("a", 2020, 4, 9.0),
         ("a", 2020, 5, 3.0), ("a", 2021, 1, 50.0), ("a", 2020, 5, None), ("A", 2020, 1, 7.0), ("b", 2020, 2, 6.0)],
        "location string, year int, month int, wave_height_m double",
    )
    storms = spark.createDataFrame(
        [("a", "2020", "02"), ("a", "2020", "02"), ("a", "2020", "04"), ("b", "2020", "02"), ("a", "x", None)],
        "location string, year string, month string",
    )
    quakes = spark.createDataFrame([("a", "2020-03-05 00:00:00"), ("a", "2020-04-30 23:59:59")], "location string, t string")
    quakes = quakes.select("location", F.to_timestamp("t").alias("time"))
    stations = spark.createDataFrame([("a",), ("b",)], "station_key string")
    years = spark.createDataFrame([(2020,)], "year int")
    got = monitoring.storm_quake_overlap(readings, storms, quakes, stations, years)
    assert {tuple(r) for r in got.collect()} == {
        ("a", "neither", 2, 2.5, 0.0), ("a", "storm", 1, 5.0, 2.5), ("a", "quake", 1, 4.0, 1.5),
        ("a", "both", 1, 9.0, 6.5), ("b", "storm", 1, 6.0, None),
    }


def test_evaluation_report_agrees_with_the_selection(spark, sf_small):
    rows = forecast.evaluation_report(spark, sf_small).collect()
    chosen = forecast.stored_training(spark, sf_small).metrics.filter("selected").first()
    (overall,) = [r for r in rows if r.scope == "overall"]
    places = [r for r in rows if r.scope == "location"]
    assert (overall.model_name, overall.rmse, overall.mae, overall.r2) == (chosen.model_name, chosen.rmse, chosen.mae, chosen.r2)
    assert sum(r.samples for r in places) == overall.samples == chosen.test_samples
    assert sum(r.samples * r.rmse**2 for r in places) / overall.samples == pytest.approx(overall.rmse**2, rel=1e-3)
