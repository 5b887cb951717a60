"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from swellkit.plans import batch, ingest
from swellkit.retrieval import knn


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_star_join_broadcasts_the_station_dimension(spark, sf_small):
    plan = _plan(batch.star_join_readings(spark, sf_small))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_quake_distance_join_is_an_equi_join(spark, sf_small):
    plan = _plan(batch.quakes_within_radius(spark, sf_small))
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_no_row_at_a_time_python(spark, sf_small):
    for job in (batch.surf_score_frame, batch.seasonal_rank, batch.rank_within_location, ingest.union_readings):
        plan = _plan(job(spark, sf_small))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_readings_scan_prunes_columns(spark, sf_small):
    df = batch.mean_height_by_location(spark, sf_small)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<location:string,wave_height_m:double>" in text
    assert "PushedFilters: [IsNotNull(wave_height_m), LessThan(wave_height_m,30.0)]" in text


def test_knn_has_no_cross_product(spark, sf_small):
    vecs = spark.read.parquet(f"{sf_small}/embeddings.parquet")
    plan = _plan(knn.knn_join(vecs, vecs, 3, True, "vec_id", "embedding", "vec_id", "embedding"))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
