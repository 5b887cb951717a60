"""Batch jobs against their reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows
from swellkit.plans import batch
from swellkit.plans import batch_sql as Q

CASES = [
    ("peak_magnitude", batch.peak_magnitude, Q.PEAK_MAGNITUDE),
    ("surfable_frequency", batch.surfable_frequency, Q.SURFABLE_FREQUENCY),
    ("seismic_recurrence", batch.seismic_recurrence, Q.SEISMIC_RECURRENCE),
    ("score_components", batch.score_components, Q.SCORE_COMPONENTS),
    ("surf_score", batch.surf_score, Q.SURF_SCORE),
    ("leaderboard", batch.leaderboard, Q.LEADERBOARD),
    ("quakes_within_radius", batch.quakes_within_radius, Q.QUAKES_WITHIN_RADIUS),
    ("quake_filter", batch.quake_filter, Q.QUAKE_FILTER),
    ("seismic_clean", batch.seismic_clean, Q.SEISMIC_CLEAN),
    ("seismic_ingest", batch.seismic_ingest, Q.SEISMIC_INGEST),
    ("quake_counts", batch.quake_counts, Q.QUAKE_COUNTS),
    ("strongest_quakes", batch.strongest_quakes, Q.STRONGEST_QUAKES),
    ("valid_readings", batch.valid_readings, Q.VALID_READINGS),
    ("enrich_readings", batch.enrich_readings, Q.ENRICH_READINGS),
    ("tag_calendar", batch.tag_calendar, Q.TAG_CALENDAR),
    ("star_join_readings", batch.star_join_readings, Q.STAR_JOIN_READINGS),
    ("seasonal_rank", batch.seasonal_rank, Q.SEASONAL_RANK),
    ("hurricane_contrast", batch.hurricane_contrast, Q.HURRICANE_CONTRAST),
    ("top_waves", batch.top_waves, Q.TOP_WAVES),
    ("yearly_trend", batch.yearly_trend, Q.YEARLY_TREND),
    ("best_month", batch.best_month, Q.BEST_MONTH),
    ("record_gap", batch.record_gap, Q.RECORD_GAP),
    ("quarterly_frequency", batch.quarterly_frequency, Q.QUARTERLY_FREQUENCY),
    ("mean_height_by_location", batch.mean_height_by_location, Q.MEAN_HEIGHT_BY_LOCATION),
    ("monthly_climatology", batch.monthly_climatology, Q.MONTHLY_CLIMATOLOGY),
    ("rank_within_location", batch.rank_within_location, Q.RANK_WITHIN_LOCATION),
    ("spark_location_summary", batch.spark_location_summary, Q.SPARK_LOCATION_SUMMARY),
    ("quake_depth_profile", batch.quake_depth_profile, Q.QUAKE_DEPTH_PROFILE),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_small, name, job, sql):
    assert_same_rows(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)
