"""Station scores: peak wave size, surfable frequency, seismic recurrence and the
weighted surf potential score with its averaged-tie rank.

Readings cross one shuffle, after partial aggregation; every later step works on
one row per station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from swellkit.functions import columns as C
from swellkit.operators import quakes as Q
from swellkit.operators import readings as R
from swellkit.settings import DEFAULTS, Settings

SCORE_COLUMNS = [
    "location_name",
    "location_key",
    "max_wave_height_ft",
    "pct_of_nazare",
    "peak_score",
    "surfable_pct",
    "seismic_score",
    "surf_potential_score",
    "rank",
]
SCORE_SCHEMA = (
    "location_name string, location_key string, max_wave_height_ft double, pct_of_nazare double, "
    "peak_score double, surfable_pct double, seismic_score double, surf_potential_score double, rank int"
)


def wave_totals(readings: DataFrame, *by: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Per location (and the columns ``by``), what the peak and frequency scores need of the
    valid readings. Totals of different readings can be merged: the greatest height, and sums of the rest."""
    h = F.col("wave_height_m")
    return R.valid_readings(readings).groupBy(*by, "location").agg(
        F.max(h).alias("max_wave_height_m"),
        F.count(h).alias("total_readings"),
        F.count_if(C.is_surfable(h, settings)).alias("surfable_readings"),
        F.sum(h).alias("height_sum"),
    )


def station_wave_stats(readings: DataFrame, stations: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Peak and frequency aggregates per station over valid readings, in one pass."""
    return wave_stats(wave_totals(readings, settings=settings), stations, settings=settings)


def wave_stats(totals: DataFrame, stations: DataFrame, *by: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Peak and frequency figures of the totals at known stations.

    The rounded record percentage is monotonic in the height, so the maximum of
    the per-reading values is the rounded value of the maximum height.
    """
    agg = R.name_stations(totals, stations, settings).withColumnRenamed("location", "location_key")
    m = F.col("max_wave_height_m")
    return agg.select(
        *by,
        "location_name",
        "location_key",
        "max_wave_height_m",
        C.round_half_up(C.feet(m, settings)).alias("max_wave_height_ft"),
        C.round_half_even(C.pct_of(m, settings.nazare_height_m)).alias("pct_of_nazare"),
        C.round_half_even(C.pct_of(m, settings.lituya_height_m)).alias("pct_of_lituya"),
        "total_readings",
        "surfable_readings",
        C.round_half_up(F.col("surfable_readings") * F.lit(100.0) / F.col("total_readings")).alias("surfable_pct"),
        C.round_half_up(F.col("height_sum") / F.col("total_readings")).alias("avg_wave_height_m"),
    )


def peak_magnitude(readings: DataFrame, stations: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    return station_wave_stats(readings, stations, settings).select(
        "location_name", "location_key", "max_wave_height_m", "max_wave_height_ft", "pct_of_nazare", "pct_of_lituya"
    )


def surfable_frequency(readings: DataFrame, stations: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    return station_wave_stats(readings, stations, settings).select(
        "location_name", "location_key", "total_readings", "surfable_readings", "surfable_pct", "avg_wave_height_m"
    )


def normalize_to_max(c: str, *within: str) -> "F.Column":
    """``x / max(x) * 100`` across all rows (few: one per station) or those that are equal in
    ``within``, rounded half to even; 0 when the maximum is 0 or absent."""
    top = F.max(F.col(c)).over(Window.partitionBy(*within))
    return F.coalesce(C.round_half_even(F.try_divide(F.col(c), top) * F.lit(100.0)), F.lit(0.0))


def seismic_recurrence(station_pairs: DataFrame) -> DataFrame:
    """Per station: counted quakes, largest and mean magnitude, and the count
    normalised so the most active station scores 100."""
    agg = station_pairs.groupBy("location").agg(
        F.count("magnitude").alias("total_seismic_events"),
        F.max("magnitude").alias("max_magnitude"),
        F.avg("magnitude").alias("avg_magnitude"),
    )
    return agg.withColumn("seismic_score", normalize_to_max("total_seismic_events"))


def score_components(
    readings: DataFrame, stations: DataFrame, quake_pairs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Peak, frequency and seismic parts per station with a valid reading; a station
    without counted quakes gets 0 events and a seismic score of 0."""
    return with_seismic(station_wave_stats(readings, stations, settings), quake_pairs)


def with_seismic(waves: DataFrame, quake_pairs: DataFrame, *by: str) -> DataFrame:
    """Wave figures of stations with their seismic part."""
    seismic = seismic_recurrence(quake_pairs).select(
        F.col("location").alias("location_key"), "total_seismic_events", "seismic_score"
    )
    joined = waves.join(seismic, "location_key", "left")
    return joined.select(
        *by,
        "location_name",
        "location_key",
        "max_wave_height_ft",
        "pct_of_nazare",
        "surfable_pct",
        F.coalesce(F.col("total_seismic_events"), F.lit(0).cast("long")).alias("total_seismic_events"),
        F.coalesce(F.col("seismic_score"), F.lit(0.0)).alias("seismic_score"),
    )


def average_rank(score_col: str, *within: str) -> "F.Column":
    """Descending rank where tied rows take the integer part of their mean position
    (scores 9, 9, 9, 5, 5, 1 rank 2, 2, 2, 4, 4, 6)."""
    first = F.rank().over(Window.partitionBy(*within).orderBy(F.col(score_col).desc()))
    ties = F.count(F.lit(1)).over(Window.partitionBy(*within, score_col))
    return F.floor(first + (ties - F.lit(1)) / F.lit(2.0)).cast("int")


def surf_score(components: DataFrame, settings: Settings = DEFAULTS, boards: tuple[str, ...] = ()) -> DataFrame:
    """The weighted surf potential score of each station and its rank, best first. Rows that
    differ in the columns ``boards`` are ranked apart.

    The peak part rescales the rounded record percentage so the leading station
    gets 100; each part is rounded before weighting.
    """
    scored = components.withColumn("peak_score", normalize_to_max("pct_of_nazare", *boards)).withColumn(
        "surf_potential_score",
        C.round_half_even(
            F.col("peak_score") * F.lit(settings.peak_weight)
            + F.col("surfable_pct") * F.lit(settings.frequency_weight)
            + F.col("seismic_score") * F.lit(settings.seismic_weight)
        ),
    )
    ranked = scored.withColumn("rank", average_rank("surf_potential_score", *boards))
    return ranked.select(*boards, *SCORE_COLUMNS)


def surf_score_from_tables(
    readings: DataFrame, stations: DataFrame, events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """The flagship plan from stored readings, stations and the quake catalogue."""
    pairs = Q.station_quakes(events, stations, settings)
    return surf_score(score_components(readings, stations, pairs, settings), settings)


def leaderboard(scores: DataFrame) -> DataFrame:
    """Stations by rank, then key, numbered 1..n."""
    w = Window.orderBy(F.col("rank").asc(), F.col("location_key").asc())
    return scores.select(
        F.row_number().over(w).cast("int").alias("position"),
        "location_key",
        "location_name",
        "surf_potential_score",
        "pct_of_nazare",
        "rank",
    )
