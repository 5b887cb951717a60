"""Zone publishing writes every dataset under its zone and reports what it wrote."""

from __future__ import annotations

import pytest

from swellkit.plans import batch, ingest, warehouse


def test_publish_zones(spark, sf_tiny):
    rows = {(r.zone, r.dataset): (r.row_count, r.file_count) for r in warehouse.publish_zones(spark, sf_tiny).collect()}
    assert set(rows) == {
        ("raw", "buoy_lines"), ("raw", "storm_lines"), ("raw", "quake_events"), ("raw", "record_waves"),
        ("processed", "buoy_data_clean"), ("processed", "storm_data_clean"), ("processed", "seismic_data_clean"),
        ("processed", "benchmarks_clean"), ("processed", "surf_scores"),
        ("final", "spark_buoy_transformed"), ("final", "spark_location_summary"),
    }
    for name in ("buoy_lines", "storm_lines", "quake_events", "record_waves"):
        assert rows[("raw", name)][0] == spark.read.parquet(f"{sf_tiny}/{name}.parquet").count()
    assert rows[("processed", "surf_scores")][0] == batch.surf_score_frame(spark, sf_tiny).count()
    assert rows[("final", "spark_location_summary")][0] == batch.mean_height_by_location(spark, sf_tiny).select(
        "location").union(batch.valid_readings(spark, sf_tiny).select("location")).distinct().count()
    assert all(files >= 1 for count, files in rows.values() if count > 0)


def test_stopped_run_leaves_the_last_release(spark, sf_tiny, odd_dir, monkeypatch):
    warehouse.publish_zones(spark, odd_dir)
    before = warehouse.zones(spark, odd_dir)

    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as stopped:
        stopped.setattr(warehouse.A, "location_summary", stop)  # the last dataset
        with pytest.raises(RuntimeError, match="stopped for the test"):
            warehouse.publish_zones(spark, odd_dir)
    after = warehouse.zones(spark, odd_dir)
    assert (after.version, after.partitions) == (before.version, before.partitions)
    assert spark.read.parquet(after.path_of("raw/record_waves")).count() > 0


def test_published_storms_are_those_of_the_storm_load(spark, sf_tiny):
    warehouse.publish_zones(spark, sf_tiny)
    published = spark.read.parquet(warehouse.zones(spark, sf_tiny).path_of("processed/storm_data_clean"))
    loaded = ingest.storm_ingest(spark, sf_tiny)
    assert published.columns == loaded.columns
    assert published.exceptAll(loaded).count() == loaded.exceptAll(published).count() == 0
