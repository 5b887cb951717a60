"""Model training and scoring with MLlib on the prepared feature arrays."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swellkit.session import cut_lineage
from swellkit.sources.tables import bounded_broadcast

MODEL_ORDER = ["linear_regression", "random_forest", "gradient_boosting"]
# Candidate thresholds per feature for the tree models. Finer than Spark's default of
# 32, so splits come close to an exhaustive threshold search on these few thousand
# monthly rows.
TREE_BINS = 128
# Least training rows in a leaf. A single missing-value code lifts a monthly mean by metres;
# in a leaf of this size it weighs little, so no training row has to be left out. Of 1, 20, 50
# and 100, 50 had the least error on held-out training rows for boosting, and nearly so for the forest.
LEAF_ROWS = 50


# A feature that varies by less than this within every location tells nothing there.
LEAST_SPREAD = 1e-9


def as_vectors(rows: DataFrame, col: str = "features") -> DataFrame:
    """The feature array as an MLlib vector column ``vec``."""
    return rows.withColumn("vec", array_to_vector(col))


@dataclass(frozen=True)
class LocationLinear:
    """A linear model with a level of its own for each location and slopes that all share.

    ``table`` has one row (location, level, slopes) per location of the training rows, and one
    without a location whose level, the mean over these rows, serves all other locations.
    """

    table: DataFrame

    def predict(self, rows: DataFrame) -> DataFrame:
        common = self.table.where("location IS NULL").first()
        levels = bounded_broadcast(self.table.where("location IS NOT NULL").select("location", "level"))
        slopes = F.array(*[F.lit(b) for b in common["slopes"]])
        part = F.aggregate(F.zip_with(slopes, F.slice("features", 1, len(common["slopes"])), lambda b, x: b * x), F.lit(0.0), lambda a, x: a + x)
        return rows.join(levels, "location", "left").withColumn("prediction", F.coalesce("level", F.lit(common["level"])) + part).drop("level")

    def save(self, path: str) -> None:
        self.table.write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, path: str) -> LocationLinear:
        return cls(SparkSession.active().read.parquet(path))


def train_linear(train: DataFrame, n_numeric: int) -> LocationLinear:
    """Least squares on the first ``n_numeric`` features and a flag for each location.

    Once each location's means are taken off, the flags drop out of the problem: the slopes come
    from the numeric features alone, and the levels from the means. So the equations stay
    the same size for any number of locations, and predictions equal those of the full fit.
    """
    positions = range(n_numeric)
    means = cut_lineage(train.groupBy("location").agg(
        F.array(*[F.avg(F.get("features", i)) for i in positions]).alias("_x"), F.avg("target").alias("_y"), F.count(F.lit(1)).alias("_n"),
    ))
    joined = train.select("location", "features", "target").join(bounded_broadcast(means), "location")
    inner = cut_lineage(joined.select(
        F.zip_with(F.slice("features", 1, n_numeric), "_x", lambda x, m: x - m).alias("x"), (F.col("target") - F.col("_y")).alias("y")))
    spread = inner.agg(*[F.max(F.abs(F.get("x", i))) for i in positions]).first()
    varying = [i for i in positions if (spread[i] or 0.0) > LEAST_SPREAD]
    slopes = [0.0] * n_numeric
    if varying:
        lr = LinearRegression(
            featuresCol="vec", labelCol="y", regParam=0.0, elasticNetParam=0.0,
            fitIntercept=False, standardization=False, solver="normal",
        )
        fitted = lr.fit(inner.withColumn("vec", array_to_vector(F.array(*[F.get("x", i) for i in varying]))))
        for i, b in zip(varying, fitted.coefficients):
            slopes[i] = float(b)
    explained = sum((F.get("_x", i) * F.lit(b) for i, b in enumerate(slopes)), F.lit(0.0))
    levels = means.select("location", (F.col("_y") - explained).alias("level"), "_n")
    common = levels.agg(F.lit(None).cast("string").alias("location"), (F.sum(F.col("level") * F.col("_n")) / F.sum("_n")).alias("level"))
    table = levels.drop("_n").unionByName(common).withColumn("slopes", F.array(*[F.lit(b) for b in slopes]))
    return LocationLinear(cut_lineage(table))


def train_random_forest(train: DataFrame):
    rf = RandomForestRegressor(
        featuresCol="vec", labelCol="target", numTrees=100, maxDepth=10,
        featureSubsetStrategy="all", seed=42, maxBins=TREE_BINS, minInstancesPerNode=LEAF_ROWS,
    )
    return rf.fit(as_vectors(train))


def train_gradient_boosting(train: DataFrame):
    gbt = GBTRegressor(
        featuresCol="vec", labelCol="target", maxIter=100, maxDepth=5, stepSize=0.1,
        seed=42, lossType="squared", maxBins=TREE_BINS, minInstancesPerNode=LEAF_ROWS,
    )
    return gbt.fit(as_vectors(train))


def predict(model, rows: DataFrame) -> DataFrame:
    """Model predictions as a ``prediction`` column next to the input columns."""
    if isinstance(model, LocationLinear):
        return model.predict(rows)
    return model.setFeaturesCol("vec").setPredictionCol("prediction").transform(as_vectors(rows)).drop("vec")


def save_model(model, path: str) -> None:
    """Store a model in place of an earlier one."""
    if isinstance(model, LocationLinear):
        model.save(path)
    else:
        model.write().overwrite().save(path)
