"""Forecast jobs: monthly features through trained models, stored artifacts and
forecasts.

The readings are reduced to monthly rows first; the prepared rows are
checkpointed so the three model fits and the evaluation reuse them without
recomputing the aggregation, and a lost executor does not send the job back to
the raw readings.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from swellkit.forecast import backtest as BT
from swellkit.forecast import features as FE
from swellkit.forecast import metrics as ME
from swellkit.forecast import models as MO
from swellkit.functions import columns as C
from swellkit.session import cut_lineage, job_dir, prepare
from swellkit.settings import DEFAULTS, Settings
from swellkit.sources import sinks
from swellkit.sources.tables import bounded_broadcast, readings

KEY = FE.KEY
MODEL_CLASSES = {
    "linear_regression": MO.LocationLinear,
    "random_forest": RandomForestRegressionModel,
    "gradient_boosting": GBTRegressionModel,
}


@dataclass
class Prepared:
    monthly: DataFrame  # every monthly feature row
    index: DataFrame  # distinct locations with positions
    names: list  # feature names in vector order
    rows: DataFrame  # labelled rows: split, raw, features_scaled, features
    means: list
    stds: list
    fills: list


def monthly(spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Monthly feature rows of the stored readings (a lazy plan)."""
    return FE.monthly_features(readings(prepare(spark), base_dir), settings)


def prepare_rows(spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS) -> Prepared:
    """Labelled monthly rows with split, raw vector, scaled and imputed features, and the fitted statistics."""
    feats = cut_lineage(monthly(spark, base_dir, settings))
    index = bounded_broadcast(FE.location_index(feats), settings=settings)
    names = FE.feature_names([r["location"] for r in index.orderBy("loc_pos").select("location").collect()])
    labelled = FE.with_split(FE.with_target(feats), settings)
    hot = FE.one_hot(labelled, index)
    return Prepared(feats, index, names, *_fitted_features(hot.withColumn("raw", FE.raw_vector(hot))))


def _fitted_features(with_raw: DataFrame) -> tuple[DataFrame, list, list, list]:
    """Rows with scaled and imputed ``features``, and the statistics of the training rows for it."""
    means, stds = FE.fit_scaling(with_raw.filter(F.col("split") == "train"))
    scaled = FE.apply_scaling(with_raw, means, stds)
    fills = FE.fit_imputation(scaled.filter(F.col("split") == "train"))
    return cut_lineage(FE.apply_imputation(scaled, fills)), means, stds, fills


# -- feature queries ---------------------------------------------------------

def monthly_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly per-location features: height statistics, wind, period, surfable share, record percentage, rolling mean."""
    return monthly(spark, base_dir).select(*FE.FEATURE_COLUMNS)


def next_month_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly rows with the next present month's mean height as the label."""
    return FE.with_target(monthly(spark, base_dir)).select(*KEY, "avg_wave_height_m", "rolling_3m_avg", "target")


def one_hot_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each monthly row's location as one flag per distinct location, and the location decoded back."""
    feats = cut_lineage(monthly(spark, base_dir).select(*KEY))
    index = bounded_broadcast(FE.location_index(feats))
    hot = FE.one_hot(feats, index)
    return FE.decode_one_hot(hot, index).select(*KEY, "loc_flags", "decoded_location")


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labelled monthly rows split about 80/20 by a hash of their key."""
    return FE.with_split(FE.with_target(monthly(spark, base_dir))).select(*KEY, "split")


def standard_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled rows with features standardised by training statistics."""
    return prepare_rows(spark, base_dir).rows.select(*KEY, "split", "features_scaled")


def impute_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled rows with missing scaled features filled with the training means."""
    return prepare_rows(spark, base_dir).rows.select(*KEY, "split", "features")


# -- training ----------------------------------------------------------------

def _fit(name: str, prep: Prepared):
    train = prep.rows.filter(F.col("split") == "train")
    if name == "linear_regression":
        return MO.train_linear(train, len(FE.NUMERIC_FEATURES))
    if name == "random_forest":
        return MO.train_random_forest(train)
    return MO.train_gradient_boosting(train)


def _test_predictions(model, rows: DataFrame) -> DataFrame:
    return MO.predict(model, rows.filter(F.col("split") == "test")).select(*KEY, "target", "prediction")


def _train_one(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    prep = prepare_rows(spark, base_dir)
    return _test_predictions(_fit(name, prep), prep.rows)


def train_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares predictions of next month's mean height for the test rows. The model knows
    locations by name, so the rows carry no location flags."""
    labelled = cut_lineage(FE.with_split(FE.with_target(monthly(spark, base_dir))))
    rows = _fitted_features(labelled.withColumn("raw", FE.numeric_vector()))[0]
    model = MO.train_linear(rows.filter(F.col("split") == "train"), len(FE.NUMERIC_FEATURES))
    return _test_predictions(model, rows)


def train_random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random-forest predictions (100 trees, depth 10) for the test rows."""
    return _train_one(spark, base_dir, "random_forest")


def train_gradient_boosting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gradient-boosted-tree predictions (100 stages, depth 5, rate 0.1) for the test rows."""
    return _train_one(spark, base_dir, "gradient_boosting")


def forecast_backtest(spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The forest's error in each year when trained on the years before it, beside a baseline."""
    return BT.backtest(readings(prepare(spark), base_dir), settings)


def _select(scores: DataFrame) -> DataFrame:
    """Exactly one selected row: the lowest rounded RMSE, ties to the earlier model."""
    order = F.array_position(F.array(*[F.lit(n) for n in MO.MODEL_ORDER]), F.col("model_name"))
    w = Window.orderBy(F.col("rmse").asc_nulls_last(), order.asc())
    return scores.withColumn("selected", F.row_number().over(w) == F.lit(1))


def forecast_training(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole training job. Stores the labelled rows partitioned by split, the
    feature order with scaling and imputation statistics, every fitted model and
    the metrics with the selection; checks that the reloaded selected model gives
    the same test predictions; returns the metrics rows."""
    prepare(spark)
    root = job_dir(spark, "forecast", base_dir)
    prep = prepare_rows(spark, base_dir)
    prep.rows.select(*KEY, *[c for c in FE.NUMERIC_FEATURES if c not in KEY], "target", "split", "raw", "features").write.mode(
        "overwrite"
    ).partitionBy("split").parquet(f"{root}/labelled")
    counts = prep.rows.groupBy("split").count().collect()
    n = {r["split"]: r["count"] for r in counts}
    scores, fitted = [], {}
    for name in MO.MODEL_ORDER:
        fitted[name] = _fit(name, prep)
        MO.save_model(fitted[name], f"{root}/models/{name}")
        scores.append(ME.model_scores(_test_predictions(fitted[name], prep.rows), name))
    metrics = _select(scores[0].unionByName(scores[1]).unionByName(scores[2])).withColumns(
        {
            "train_samples": F.lit(n.get("train", 0)).cast("long"),
            "test_samples": F.lit(n.get("test", 0)).cast("long"),
        }
    )
    metrics = metrics.select("model_name", "rmse", "mae", "r2", "train_samples", "test_samples", "selected")
    metrics.write.mode("overwrite").parquet(f"{root}/metrics")
    stored = spark.read.parquet(f"{root}/metrics")
    best = stored.filter("selected").first()["model_name"]
    spec = [(i, name, prep.means[i], prep.stds[i], prep.fills[i]) for i, name in enumerate(prep.names)]
    spark.createDataFrame(spec, "position int, feature string, mean double, std double, fill double").write.mode("overwrite").parquet(f"{root}/feature_spec")
    _check_reload(root, best, fitted[best], prep)
    return stored


def _check_reload(root: str, name: str, model, prep: Prepared) -> None:
    reloaded = MODEL_CLASSES[name].load(f"{root}/models/{name}")
    a = _test_predictions(model, prep.rows).withColumnRenamed("prediction", "a")
    b = _test_predictions(reloaded, prep.rows).select(*KEY, F.col("prediction").alias("b"))
    worst = a.join(b, KEY, "inner").agg(F.max(F.abs(F.col("a") - F.col("b"))).alias("d")).first()["d"]
    if worst is not None and worst > 1e-9:
        raise RuntimeError(f"reloaded {name} model differs from the trained one by {worst}")


@dataclass
class Stored:
    root: str
    metrics: DataFrame
    best: str
    spec: list


def stored_training(spark: SparkSession, base_dir: str) -> Stored:
    """The stored artifacts of the training job for these inputs, training first when
    none are stored."""
    prepare(spark)
    root = job_dir(spark, "forecast", base_dir)
    try:
        metrics = spark.read.parquet(f"{root}/metrics")
        spec_rows = spark.read.parquet(f"{root}/feature_spec").orderBy("position").collect()
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        forecast_training(spark, base_dir)
        return stored_training(spark, base_dir)
    best = metrics.filter("selected").first()["model_name"]
    return Stored(root, metrics, best, spec_rows)


def _score_vectors(rows: DataFrame, stored: Stored, name: str | None = None) -> DataFrame:
    """Scale, impute and score raw vectors with the stored statistics and model."""
    name = name or stored.best
    spec = stored.spec
    scaled = FE.apply_scaling(rows, [r["mean"] for r in spec], [r["std"] for r in spec])
    filled = FE.apply_imputation(scaled, [r["fill"] for r in spec])
    model = MODEL_CLASSES[name].load(f"{stored.root}/models/{name}")
    return MO.predict(model, filled)


def select_best_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three models' test RMSE, MAE and R-squared, with the lowest-RMSE model selected."""
    return stored_training(spark, base_dir).metrics.select("model_name", "rmse", "mae", "r2", "selected")


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """The forest's importances per named input, largest first."""
    stored = stored_training(spark, base_dir)
    model = RandomForestRegressionModel.load(f"{stored.root}/models/random_forest")
    values = model.featureImportances.toArray().tolist()
    names = [r["feature"] for r in stored.spec]
    df = spark.createDataFrame(list(zip(names, [float(v) for v in values])), "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.withColumn("importance_rank", F.row_number().over(w).cast("int"))


def _labelled_rows(spark: SparkSession, stored: Stored) -> DataFrame:
    return spark.read.parquet(f"{stored.root}/labelled")


def scenario_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """A typical next-month height per location: the mean raw test vector, with that
    location's flag set, scored by the selected model. The predictions are stored
    with a generation time and the model name."""
    stored = stored_training(spark, base_dir)
    n_numeric = len(FE.NUMERIC_FEATURES)
    values = _labelled_rows(spark, stored).select("split", F.posexplode("raw").alias("pos", "x")).filter(F.col("pos") < n_numeric)
    # A missing test value counts as the training mean of its feature, as in the model's input.
    is_test = F.col("split") == "test"
    sums = values.groupBy("pos").agg(
        F.avg(F.when(~is_test, F.col("x"))).alias("train"), F.sum(F.when(is_test, F.col("x"))).alias("known"),
        F.count_if(is_test & F.col("x").isNull()).alias("missing"), F.count_if(is_test).alias("n"),
    )
    mean = (F.coalesce("known", F.lit(0.0)) + F.when(F.col("missing") > 0, F.col("missing") * F.col("train")).otherwise(0.0)) / F.col("n")
    means = {r["pos"]: r["m"] for r in sums.filter("n > 0").select("pos", mean.alias("m")).collect()}
    index = bounded_broadcast(FE.location_index(monthly(spark, base_dir)))
    hot = FE.one_hot(index.select("location"), index)
    numeric = F.array(*[F.lit(means.get(i)).cast("double") for i in range(n_numeric)])
    rows = hot.withColumn("raw", F.concat(numeric, F.transform("loc_flags", lambda x: x.cast("double"))))
    p = F.col("prediction")
    out = _score_vectors(rows, stored).select(
        "location",
        C.round_half_even(p).alias("predicted_wave_m"),
        C.round_half_even(C.feet(p)).alias("predicted_wave_ft"),
        C.yes_no(C.is_surfable(p)).alias("surfable"),
        C.round_half_even(C.pct_of(p, DEFAULTS.nazare_height_m)).alias("pct_of_nazare"),
    )
    stamp = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    out.withColumns({"generated_at": F.lit(stamp), "model_name": F.lit(stored.best)}).write.mode(
        "overwrite"
    ).parquet(f"{stored.root}/scenario_predictions")
    return spark.read.parquet(f"{stored.root}/scenario_predictions").drop("generated_at", "model_name")


def latest_month_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each location's latest monthly row scored by the stored selected model: a
    forecast for the following calendar month."""
    stored = stored_training(spark, base_dir)
    feats = monthly(spark, base_dir)
    index = bounded_broadcast(FE.location_index(feats))
    w = Window.partitionBy("location").orderBy(F.col("year").desc(), F.col("month").desc())
    latest = feats.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")
    hot = FE.one_hot(latest, index)
    rows = hot.withColumn("raw", FE.raw_vector(hot))
    nxt = F.add_months(F.make_date(F.col("year"), F.col("month"), F.lit(1)), 1)
    return _score_vectors(rows, stored).select(
        "location",
        F.year(nxt).alias("forecast_year"),
        F.month(nxt).alias("forecast_month"),
        F.col("prediction").alias("predicted_wave_m"),
    )


EVALUATION_SCHEMA = (
    "overall struct<model_name: string, samples: bigint, rmse: double, mae: double, r2: double, mape: double, "
    "max_error: double, within_10pct: double, within_20pct: double, within_50pct: double>, "
    "by_location array<struct<location: string, samples: bigint, rmse: double, mae: double, r2: double>>"
)


def evaluation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The selected model's errors on the test rows, overall and by location, stored as
    one nested JSON document and read back with one row per object."""
    stored = stored_training(spark, base_dir)
    test = _labelled_rows(spark, stored).filter(F.col("split") == "test")
    scored = cut_lineage(_score_vectors(test, stored).select("location", "target", "prediction"))
    overall = ME.regression_metrics(scored, stored.best)
    places = ME.metrics_by_location(scored)
    report = overall.select(F.struct(*overall.columns).alias("overall")).crossJoin(
        places.agg(F.array_sort(F.collect_list(F.struct(*places.columns))).alias("by_location"))
    )
    path = f"{stored.root}/evaluation"
    sinks.write_json(report, path)
    document = spark.read.schema(EVALUATION_SCHEMA).json(path)
    total = document.select(F.lit("overall").alias("scope"), F.lit("").alias("location"), "overall.*")
    by_location = document.select(F.lit("location").alias("scope"), F.inline("by_location"))
    return total.unionByName(by_location, allowMissingColumns=True)


# -- evaluation of a prediction column ----------------------------------------

def _labelled_with_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    labelled = FE.with_target(monthly(spark, base_dir))
    return labelled.withColumn("prediction", F.col("rolling_3m_avg"))


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error measures of the three-month rolling mean as a forecast of the label."""
    return ME.regression_metrics(_labelled_with_baseline(spark, base_dir), "rolling_3m_avg")


def metrics_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per location: samples, RMSE, MAE and R-squared of the rolling mean as a forecast."""
    return ME.metrics_by_location(_labelled_with_baseline(spark, base_dir))


def prediction_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per location: number, mean, largest and smallest forecast (the rolling mean)."""
    return ME.prediction_profile(_labelled_with_baseline(spark, base_dir))


FEATURE_TABLE_SCHEMA = (
    "location_key string, year bigint, month bigint, avg_wave_height_m double, max_wave_height_m double, "
    "min_wave_height_m double, std_wave_height_m double, avg_wind_speed double, avg_period double, "
    "surfable_count bigint, total_readings bigint, surfable_pct double, pct_of_nazare double, "
    "rolling_3m_avg double, is_hurricane_season bigint, event_time string, record_id string"
)


def feature_table_export(spark: SparkSession, base_dir: str, as_of: _dt.datetime | None = None) -> DataFrame:
    """Monthly features exported to an offline feature table with the declared
    17-field schema, zero-based record ids in key order and an event time; the
    schema description is stored beside it."""
    from swellkit.functions.ordinal import ordinal_within

    as_of = as_of or _dt.datetime(2024, 12, 31, 0, 0, 0)
    feats = monthly(spark, base_dir)
    numbered = ordinal_within(
        feats.withColumn("_all", F.lit(0)), ["_all"],
        [F.col("location").asc(), F.col("year").asc(), F.col("month").asc()], "_ordinal",
    )
    event_time = as_of.strftime("%Y-%m-%dT%H:%M:%S") + (f".{as_of.microsecond:06d}" if as_of.microsecond else "")
    typed = numbered.select(
        F.col("location").alias("location_key"),
        F.col("year").cast("long"),
        F.col("month").cast("long"),
        "avg_wave_height_m", "max_wave_height_m", "min_wave_height_m", "std_wave_height_m",
        "avg_wind_speed", "avg_period",
        F.col("surfable_count").cast("long"),
        F.col("total_readings").cast("long"),
        "surfable_pct", "pct_of_nazare", "rolling_3m_avg",
        F.col("is_hurricane_season").cast("long"),
        F.lit(event_time).alias("event_time"),
        F.format_string("surf-%05d", F.col("_ordinal") - F.lit(1)).alias("record_id"),
    )
    root = job_dir(spark, "feature_store", base_dir)
    typed.write.mode("overwrite").parquet(f"{root}/features")
    schema_rows = [(f.name, f.dataType.simpleString()) for f in spark.createDataFrame([], FEATURE_TABLE_SCHEMA).schema]
    spark.createDataFrame(schema_rows, "name string, type string").coalesce(1).write.mode("overwrite").json(
        f"{root}/schema"
    )
    return spark.read.schema(FEATURE_TABLE_SCHEMA).parquet(f"{root}/features")
