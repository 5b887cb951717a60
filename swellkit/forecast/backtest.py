"""Testing the wave forecast on each year with only what was known before it."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swellkit.forecast import features as FE
from swellkit.forecast import models as MO
from swellkit.session import cut_lineage
from swellkit.settings import DEFAULTS, Settings
from swellkit.sources.tables import bounded_broadcast

#: Years whose models are trained side by side. One year's rows are few for a cluster.
YEARS_AT_ONCE = 4
#: Partitions of the training rows. With a fixed number, a model depends on its own rows alone.
PARTITIONS = 16
SCHEMA = "target_year int, train_samples bigint, test_samples bigint, rmse double, baseline_rmse double"


def labelled_by_year(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Monthly features with the next month's mean height and its ``target_year``, from
    readings without the codes that stand for missing heights."""
    monthly = cut_lineage(FE.monthly_features(readings.where(F.col("wave_height_m") < settings.max_height_m), settings))
    month = F.struct("year", "month")
    following = monthly.select("location", "year", "month").withColumn("_next", F.lead(month).over(FE.by_month()))
    targets = following.select("location", "year", "month", F.col("_next.year").alias("target_year"))
    return FE.with_target(monthly, settings).join(targets, FE.KEY)


def _vectors(train: DataFrame, test: DataFrame, settings: Settings) -> tuple[DataFrame, DataFrame]:
    """Scaled and filled vectors of both sets. Locations, means and deviations come from the
    training rows; a test row of a location unknown there has no location flag."""
    index = FE.location_index(train)
    known = index.count()
    index = bounded_broadcast(index.select("location", "loc_pos"), settings=settings)
    flags = F.transform(F.sequence(F.lit(0), F.lit(known - 1)), lambda i: F.coalesce(i == F.col("loc_pos"), F.lit(False)).cast("int"))

    def raw(rows: DataFrame) -> DataFrame:
        flagged = rows.join(index, "location", "left").withColumn("loc_flags", flags)
        return flagged.withColumn("raw", FE.raw_vector(flagged))

    learned = raw(train)
    means, deviations = FE.fit_scaling(learned)
    fills = FE.fit_imputation(FE.apply_scaling(learned, means, deviations))

    def ready(rows: DataFrame) -> DataFrame:
        scaled = FE.apply_scaling(rows, means, deviations)
        return FE.apply_imputation(scaled, fills).select(*FE.KEY, "avg_wave_height_m", "target", "features")

    return ready(learned), ready(raw(test))


def year_errors(labelled: DataFrame, year: int, settings: Settings = DEFAULTS) -> tuple:
    """Train on all rows with an earlier target year, and compare the errors on this year's rows
    with those of expecting no change."""
    train, test = _vectors(labelled.where(F.col("target_year") < year), labelled.where(F.col("target_year") == year), settings)
    # Bagging draws by partition and row number: the same rows always make the same model.
    train = cut_lineage(train.repartition(PARTITIONS, *FE.KEY).sortWithinPartitions(*FE.KEY))
    model = MO.train_random_forest(train)

    def error(guess: str):
        return F.sqrt(F.avg(F.pow(F.col(guess) - F.col("target"), F.lit(2.0))))

    errors = MO.predict(model, test).agg(F.count(F.lit(1)), error("prediction"), error("avg_wave_height_m")).first()
    return year, train.count(), *errors


def backtest(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """One row per target year but the first: training and test rows, the model's error and that
    of the baseline, which expects each month to repeat the one before.

    Readings of later years take no part in a year's training: neither in its rows nor in the
    scaling, the filled values or the known locations. Adding them changes no earlier year.
    """
    labelled = cut_lineage(labelled_by_year(readings, settings))
    years = [r[0] for r in labelled.select("target_year").distinct().orderBy("target_year").collect()]
    spark = readings.sparkSession
    with ThreadPool(YEARS_AT_ONCE) as pool:
        rows = pool.map(inheritable_thread_target(spark)(lambda year: year_errors(labelled, year, settings)), years[1:], chunksize=1)
    return spark.createDataFrame(rows, SCHEMA)
