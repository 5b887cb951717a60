"""Forecast jobs without a fixed SQL answer, checked by brute force with NumPy and
by the invariants the jobs promise, on sf0.01."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from swellkit.forecast import features as FE
from swellkit.forecast import models as MO
from swellkit.plans import forecast


@pytest.fixture(scope="module")
def prepared(spark, sf_small):
    return forecast.prepare_rows(spark, sf_small)


@pytest.fixture(scope="module")
def local_rows(prepared):
    rows = prepared.rows.select("location", "year", "month", "split", "raw", "features_scaled", "features", "target").collect()
    return rows


def _matrix(rows, col):
    return np.array([[np.nan if v is None else v for v in r[col]] for r in rows], dtype=float)


def test_scaling_and_imputation_match_numpy(local_rows):
    raw = _matrix(local_rows, "raw")
    train = np.array([r["split"] == "train" for r in local_rows])
    mean = np.nanmean(raw[train], axis=0)
    std = np.nanstd(raw[train], axis=0)
    std[(std == 0) | np.isnan(std)] = 1.0
    scaled = (raw - mean) / std
    got = _matrix(local_rows, "features_scaled")
    assert np.allclose(np.nan_to_num(got, nan=1e300), np.nan_to_num(scaled, nan=1e300), rtol=1e-9, atol=1e-9)
    fill = np.nanmean(scaled[train], axis=0)
    fill[np.isnan(fill)] = 0.0
    imputed = np.where(np.isnan(scaled), fill, scaled)
    assert np.allclose(_matrix(local_rows, "features"), imputed, rtol=1e-9, atol=1e-9)


def test_vector_layout(prepared, local_rows):
    n_locations = prepared.monthly.select("location").distinct().count()
    assert len(prepared.names) == len(FE.NUMERIC_FEATURES) + n_locations
    assert all(len(r["raw"]) == len(prepared.names) for r in local_rows)
    assert all(sum(r["raw"][len(FE.NUMERIC_FEATURES):]) == 1.0 for r in local_rows)


def test_linear_predictions_equal_least_squares(spark, sf_small, local_rows):
    train = [r for r in local_rows if r["split"] == "train"]
    x = np.array([r["features"] for r in train])
    y = np.array([r["target"] for r in train])
    design = np.hstack([np.ones((len(x), 1)), x])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    test = {(r["location"], r["year"], r["month"]): r for r in local_rows if r["split"] == "test"}
    got = forecast.train_linear(spark, sf_small).collect()
    assert len(got) == len(test)
    for g in got:
        r = test[(g.location, g.year, g.month)]
        want = float(np.dot(np.concatenate([[1.0], r["features"]]), beta))
        assert math.isclose(g.prediction, want, rel_tol=1e-6, abs_tol=1e-6)


def test_linear_model_for_thousands_of_locations(spark):
    """Residuals of a least-squares fit sum to 0 in every location and with every feature."""
    noise = F.rand(7) - 0.5
    rows = spark.range(20_000).select(
        (F.col("id") % 5_000).cast("string").alias("location"), F.array(F.randn(1), F.randn(2) + F.col("id") % 5_000, F.lit(3.0)).alias("features"))
    rows = rows.withColumn("target", F.sqrt(F.col("location").cast("double")) + 2 * F.col("features")[0] - 0.5 * F.col("features")[1] + noise)
    rows = rows.cache()
    model = MO.train_linear(rows, 3)
    left = MO.predict(model, rows).withColumn("r", F.col("target") - F.col("prediction"))
    assert left.groupBy("location").agg(F.abs(F.sum("r")).alias("s")).agg(F.max("s")).first()[0] < 1e-6
    sums = left.agg(F.sum(F.col("r") * F.col("features")[0]), F.sum(F.col("r") * F.col("features")[1]), F.stddev("r")).first()
    assert abs(sums[0]) < 1e-5 and abs(sums[1]) < 1e-5 and 0.2 < sums[2] < 0.3
    # A location without training rows gets the mean level.
    new = spark.createDataFrame([("new", [0.0, 0.0, 3.0])], "location string, features array<double>")
    levels = model.table.where("location IS NOT NULL").agg(F.avg("level")).first()[0]
    assert math.isclose(MO.predict(model, new).first().prediction, levels, rel_tol=1e-9)


def test_forest_predictions_within_training_targets(spark, sf_small, local_rows):
    targets = [r["target"] for r in local_rows if r["split"] == "train"]
    got = forecast.train_random_forest(spark, sf_small).agg(F.min("prediction"), F.max("prediction")).first()
    assert min(targets) <= got[0] and got[1] <= max(targets)


@pytest.mark.parametrize("job", [forecast.train_random_forest, forecast.train_gradient_boosting])
def test_trees_beat_the_training_mean(spark, sf_small, prepared, job):
    """Over all months, and over those without a height that stands for a missing value."""
    predicted = job(spark, sf_small).cache()
    for rows in (prepared.rows, prepared.rows.filter(~F.col("coded"))):
        mean = rows.filter("split = 'train'").agg(F.avg("target")).first()[0]
        known = predicted.join(rows.filter("split = 'test'").select(*FE.KEY), FE.KEY)
        error, baseline = known.agg(
            F.sqrt(F.avg((F.col("target") - F.col("prediction")) ** 2)), F.sqrt(F.avg((F.col("target") - F.lit(mean)) ** 2))
        ).first()
        assert error < 0.9 * baseline


@pytest.mark.parametrize("name", ["random_forest", "gradient_boosting"])
def test_trees_learn_from_all_training_rows(prepared, monkeypatch, name):
    seen = []
    monkeypatch.setattr(forecast.MO, f"train_{name}", lambda train: seen.append(train.count()))
    forecast._fit(name, prepared)
    assert seen == [prepared.rows.filter("split = 'train'").count()]


def test_training_job_and_selection(spark, sf_small, local_rows):
    metrics = forecast.forecast_training(spark, sf_small).collect()
    assert [m.model_name for m in sorted(metrics, key=lambda m: m.model_name)] == [
        "gradient_boosting", "linear_regression", "random_forest"]
    assert sum(m.selected for m in metrics) == 1
    best = min(metrics, key=lambda m: (m.rmse, ["linear_regression", "random_forest", "gradient_boosting"].index(m.model_name)))
    assert best.selected
    assert all(m.train_samples + m.test_samples == len(local_rows) for m in metrics)
    chosen = forecast.select_best_model(spark, sf_small).filter("selected").collect()
    assert [c.model_name for c in chosen] == [best.model_name]


def test_feature_importance(spark, sf_small, prepared):
    rows = forecast.feature_importance(spark, sf_small).collect()
    assert sorted(r.feature for r in rows) == sorted(prepared.names)
    assert all(r.importance >= 0 for r in rows)
    assert math.isclose(sum(r.importance for r in rows), 1.0, abs_tol=1e-9)
    ranked = sorted(rows, key=lambda r: r.importance_rank)
    assert [r.importance_rank for r in ranked] == list(range(1, len(rows) + 1))
    assert all(a.importance >= b.importance for a, b in zip(ranked, ranked[1:]))


def test_scenario_relations(spark, sf_small, prepared):
    rows = forecast.scenario_forecast(spark, sf_small).collect()
    assert len(rows) == prepared.monthly.select("location").distinct().count()
    for r in rows:
        assert r.surfable in ("Yes", "No")
        assert abs(r.predicted_wave_ft - r.predicted_wave_m * 3.28084) <= 0.011 * 3.28084 + 0.01
        assert abs(r.pct_of_nazare - r.predicted_wave_m / 26.2 * 100) <= 0.011 / 26.2 * 100 + 0.01


def test_latest_month_forecast(spark, sf_small, prepared):
    latest = {r.location: (r.year, r.month) for r in prepared.monthly.groupBy("location").agg(
        F.max(F.struct("year", "month")).alias("m")).select("location", "m.year", "m.month").collect()}
    rows = forecast.latest_month_forecast(spark, sf_small).collect()
    assert len(rows) == len(latest)
    for r in rows:
        y, m = latest[r.location]
        assert (r.forecast_year, r.forecast_month) == ((y + 1, 1) if m == 12 else (y, m + 1))
        assert math.isfinite(r.predicted_wave_m)
