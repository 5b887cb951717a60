"""Ingest and warehouse jobs against their reference SQL, on sf0.01 and the odd rows."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows
from swellkit.plans import ingest, warehouse
from swellkit.plans import ingest_sql as Q

CASES = [
    ("buoy_archive_clean", ingest.buoy_archive_clean, Q.BUOY_ARCHIVE_CLEAN),
    ("buoy_file_inventory", ingest.buoy_file_inventory, Q.BUOY_FILE_INVENTORY),
    ("storm_clean_positional", ingest.storm_clean_positional, Q.STORM_CLEAN_POSITIONAL),
    ("storm_yearly_file_pick", ingest.storm_yearly_file_pick, Q.STORM_YEARLY_FILE_PICK),
    ("storms_by_location", ingest.storms_by_location, Q.STORMS_BY_LOCATION),
    ("record_waves_clean", ingest.record_waves_clean, Q.RECORD_WAVES_CLEAN),
    ("readings_csv_roundtrip", ingest.readings_csv_roundtrip, Q.READINGS_CSV_ROUNDTRIP),
    ("union_readings", ingest.union_readings, Q.UNION_READINGS),
    ("live_surf_score", ingest.live_surf_score, Q.LIVE_SURF_SCORE),
    ("raw_to_surf_score", ingest.raw_to_surf_score, Q.RAW_TO_SURF_SCORE),
    ("dim_location_build", warehouse.dim_location_build, Q.DIM_LOCATION_BUILD),
    ("fact_wave_events", warehouse.fact_wave_events, Q.FACT_WAVE_EVENTS),
    ("star_schema_build", warehouse.star_schema_build, Q.STAR_SCHEMA_BUILD),
    ("table_counts", warehouse.table_counts, Q.TABLE_COUNTS),
    ("quality_report", warehouse.quality_report, Q.QUALITY_REPORT),
    ("wide_readings_etl", warehouse.wide_readings_etl, Q.WIDE_READINGS_ETL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_small, name, job, sql):
    assert_same_rows(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)
