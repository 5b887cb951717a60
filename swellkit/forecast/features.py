"""Monthly wave features, the next-month label, the key-hash split, and the model's
input vectors with their scaling and imputation.

Readings are aggregated to one row per location and month before anything else,
so every later step (windows, statistics, vectors) works on that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from swellkit.functions import columns as C
from swellkit.operators import readings as R
from swellkit.settings import DEFAULTS, Settings

KEY = ["location", "year", "month"]
# The model's numeric inputs, in vector order; one flag per location follows.
NUMERIC_FEATURES = [
    "month",
    "avg_wave_height_m",
    "max_wave_height_m",
    "min_wave_height_m",
    "std_wave_height_m",
    "avg_wind_speed",
    "avg_period",
    "surfable_pct",
    "pct_of_nazare",
    "rolling_3m_avg",
    "is_hurricane_season",
]
FEATURE_COLUMNS = [
    "location", "year", "month", "avg_wave_height_m", "max_wave_height_m", "min_wave_height_m",
    "std_wave_height_m", "avg_wind_speed", "avg_period", "surfable_count", "total_readings",
    "is_hurricane_season", "surfable_pct", "pct_of_nazare", "rolling_3m_avg",
]


def by_month() -> "Window":
    """Each location's months in order."""
    return Window.partitionBy("location").orderBy("year", "month")


def monthly_features(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per location (as given), year and month over valid readings: height mean,
    max, min and sample deviation; mean wind and period; surfable count and share;
    record percentage of the mean; and the mean of this and up to two earlier
    present months."""
    h = F.col("wave_height_m")
    valid = R.valid_readings(readings)
    agg = valid.groupBy(*KEY).agg(
        F.avg(h).alias("avg_wave_height_m"),
        F.max(h).alias("max_wave_height_m"),
        F.min(h).alias("min_wave_height_m"),
        F.stddev_samp(h).alias("std_wave_height_m"),
        F.avg("wind_speed_ms").alias("avg_wind_speed"),
        F.avg("dominant_period_sec").alias("avg_period"),
        F.count_if(C.is_surfable(h, settings)).alias("surfable_count"),
        F.count(F.lit(1)).alias("total_readings"),
    )
    rolling = by_month().rowsBetween(-2, 0)
    return agg.select(
        *KEY,
        "avg_wave_height_m",
        "max_wave_height_m",
        "min_wave_height_m",
        "std_wave_height_m",
        "avg_wind_speed",
        "avg_period",
        "surfable_count",
        "total_readings",
        C.in_hurricane_season("month", settings).cast("int").alias("is_hurricane_season"),
        C.round_half_even(F.col("surfable_count") / F.col("total_readings") * F.lit(100.0)).alias("surfable_pct"),
        C.round_half_even(C.pct_of("avg_wave_height_m", settings.nazare_height_m)).alias("pct_of_nazare"),
        C.round_half_even(F.avg("avg_wave_height_m").over(rolling)).alias("rolling_3m_avg"),
    )


def with_target(features: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The label: the next present month's unrounded mean of the same location; each
    location's last row has none and is dropped. ``coded`` marks rows whose own or next
    month holds a height that stands for a missing value (30 m or more)."""
    nxt = by_month()
    highest = F.greatest("max_wave_height_m", F.lead("max_wave_height_m").over(nxt))
    return features.withColumns(
        {"target": F.lead("avg_wave_height_m").over(nxt), "coded": highest >= F.lit(settings.max_height_m)}
    ).filter(F.col("target").isNotNull())


def split_column(seed: int, test_fraction: float) -> "F.Column":
    """'test' when the first 8 hex digits of md5('seed:location:year:month'), read
    as an unsigned integer over 2^32, fall below the test fraction."""
    text = F.concat_ws(
        ":", F.lit(str(seed)), F.col("location"), F.col("year").cast("string"), F.col("month").cast("string")
    )
    u = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double")
    return F.when(u / F.lit(4294967296.0) < F.lit(test_fraction), F.lit("test")).otherwise(F.lit("train"))


def with_split(labelled: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    return labelled.withColumn("split", split_column(settings.split_seed, settings.test_fraction))


def location_index(features: DataFrame) -> DataFrame:
    """Distinct locations in ascending binary order with a 0-based position and the
    count of locations (one row per location: a small table)."""
    locs = features.select("location").distinct()
    w = Window.orderBy("location")
    return locs.select(
        "location",
        (F.row_number().over(w) - F.lit(1)).cast("int").alias("loc_pos"),
        F.count(F.lit(1)).over(Window.partitionBy()).cast("int").alias("n_locations"),
    )


def one_hot(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Adds ``loc_flags``: an array with 1 at the row's location position, 0 elsewhere.
    The caller marks ``index`` for broadcast if it is small."""
    joined = rows.join(index, "location", "inner")
    flags = F.transform(
        F.sequence(F.lit(0), F.col("n_locations") - F.lit(1)), lambda i: (i == F.col("loc_pos")).cast("int")
    )
    return joined.withColumn("loc_flags", flags)


def decode_one_hot(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Recovers the location from the flags: the location at the position of the
    largest flag."""
    top = F.array_max("loc_flags")
    pos = (F.array_position("loc_flags", top) - F.lit(1)).cast("int")
    names = index.select(F.col("loc_pos").alias("_pos"), F.col("location").alias("decoded_location"))
    return rows.withColumn("_pos", pos).join(names, "_pos", "left").drop("_pos")


def numeric_vector() -> "F.Column":
    """Numeric features as an array of doubles (NULL entries kept)."""
    return F.array(*[F.col(c).cast("double") for c in NUMERIC_FEATURES])


def raw_vector(rows: DataFrame) -> "F.Column":
    """Numeric features followed by the location flags, as an array of doubles (NULL
    entries kept)."""
    return F.concat(numeric_vector(), F.transform("loc_flags", lambda x: x.cast("double")))


def feature_names(index_rows: list[str]) -> list[str]:
    return NUMERIC_FEATURES + [f"loc_{name}" for name in index_rows]


def fit_scaling(train_vectors: DataFrame, col: str = "raw") -> tuple[list, list]:
    """Per position over training rows: mean and population deviation with NULLs
    ignored, a deviation of 0 (or none) replaced by 1.

    The statistics are one value per feature, so they are fetched as short lists;
    the aggregation itself runs over the distributed rows.
    """
    exploded = train_vectors.select(F.posexplode(col).alias("pos", "x"))
    stats = exploded.groupBy("pos").agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("std"))
    rows = stats.orderBy("pos").collect()
    means = [r["mean"] for r in rows]
    stds = [1.0 if r["std"] is None or r["std"] == 0.0 else r["std"] for r in rows]
    return means, stds


def _doubles(values: list) -> "F.Column":
    return F.array(*[F.lit(v).cast("double") for v in values])


def apply_scaling(rows: DataFrame, means: list, stds: list, col: str = "raw", out: str = "features_scaled") -> DataFrame:
    """(value - mean) / deviation per position; NULL stays NULL."""
    m, s = _doubles(means), _doubles(stds)
    return rows.withColumn(out, F.transform(col, lambda x, i: (x - F.get(m, i)) / F.get(s, i)))


def fit_imputation(train_scaled: DataFrame, col: str = "features_scaled") -> list:
    """Per position, the mean of the non-NULL training values (0 when none)."""
    exploded = train_scaled.select(F.posexplode(col).alias("pos", "x"))
    rows = exploded.groupBy("pos").agg(F.avg("x").alias("fill")).orderBy("pos").collect()
    return [0.0 if r["fill"] is None else r["fill"] for r in rows]


def apply_imputation(rows: DataFrame, fills: list, col: str = "features_scaled", out: str = "features") -> DataFrame:
    f = _doubles(fills)
    return rows.withColumn(out, F.transform(col, lambda x, i: F.coalesce(x, F.get(f, i))))
