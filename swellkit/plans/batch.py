"""Batch jobs over the stored tables: station scores and the analytical queries.

Each job takes a session and the folder holding the input tables and returns a
lazy DataFrame, except where the job's purpose is to store a table, which it
writes to the session's shared work folder and reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swellkit.operators import analytics as A
from swellkit.operators import quakes as Q
from swellkit.operators import readings as R
from swellkit.operators import scoring as S
from swellkit.session import job_dir, prepare
from swellkit.settings import DEFAULTS, Settings
from swellkit.sources import sinks
from swellkit.sources.tables import quake_events, readings, stations


def _inputs(spark: SparkSession, base_dir: str):
    prepare(spark)
    return readings(spark, base_dir), stations(spark, base_dir)


def valid_readings(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Stored readings that carry a height (``strict``: also below 30 m), unchanged."""
    return R.valid_readings(readings(prepare(spark), base_dir), strict=strict)


def enrich_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid readings with feet, record-wave percentages and the surfable flag."""
    return R.enrich_readings(R.valid_readings(readings(prepare(spark), base_dir)))


def tag_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading with season, quarter and a 0/1 hurricane-season flag."""
    return R.tag_calendar(readings(prepare(spark), base_dir), flags="int")


def star_join_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide star view: readings at known stations on real dates with station and calendar attributes."""
    return R.star_join_readings(*_inputs(spark, base_dir))


def peak_magnitude(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station, the highest valid wave in metres and feet and against both record waves."""
    return S.peak_magnitude(*_inputs(spark, base_dir))


def surfable_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station, valid readings, surfable readings (>= 1.5 m), their share and the mean height."""
    return S.surfable_frequency(*_inputs(spark, base_dir))


def station_quake_pairs(spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Current quakes of magnitude 4.0 or more paired with every station within 500 km."""
    prepare(spark)
    return Q.station_quakes(quake_events(spark, base_dir), stations(spark, base_dir), settings)


def seismic_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """The earthquake catalogue flattened to typed rows with UTC times (revisions kept)."""
    return Q.flatten_quakes(quake_events(prepare(spark), base_dir))


def quake_filter(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """The current revision of each quake with magnitude >= 4.0 inside an optional time range."""
    return Q.current_quakes(quake_events(prepare(spark), base_dir), start=start, end=end).select(*Q.QUAKE_COLUMNS)


def quakes_within_radius(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (station, current strong quake) pair within 500 km, with the distance."""
    return station_quake_pairs(spark, base_dir).select("location", "quake_id", "magnitude", "time", "distance_km")


def seismic_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean per-location quake table, stored and read back."""
    pairs = station_quake_pairs(spark, base_dir).select("location", *Q.QUAKE_COLUMNS, "source")
    path = job_dir(spark, "seismic_data_clean", base_dir)
    return sinks.store_run(pairs, path)


def seismic_recurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station, counted quakes, largest and mean magnitude, and the 0-100 recurrence score."""
    return S.seismic_recurrence(station_quake_pairs(spark, base_dir))


def quake_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station, the number of counted quakes (the seismic chart)."""
    return A.quake_counts(station_quake_pairs(spark, base_dir))


def strongest_quakes(spark: SparkSession, base_dir: str, k: int | None = None) -> DataFrame:
    """Each station's counted quakes numbered from the largest; ``k`` keeps the top k."""
    return A.strongest_quakes(station_quake_pairs(spark, base_dir), k)


def score_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Peak, frequency and seismic parts per station, the input of the surf score."""
    rd, st = _inputs(spark, base_dir)
    return S.score_components(rd, st, station_quake_pairs(spark, base_dir))


def surf_score_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flagship score as a lazy plan, without storing it."""
    rd, st = _inputs(spark, base_dir)
    return S.surf_score_from_tables(rd, st, quake_events(spark, base_dir))


def surf_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship: stations ranked by surf potential; the score table is stored and
    the stored rows are returned."""
    path = job_dir(spark, "surf_scores", base_dir)
    return sinks.store_run(surf_score_frame(spark, base_dir), path)


def leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations by rank with score and record percentage, numbered 1..n."""
    return S.leaderboard(surf_score_frame(spark, base_dir))


def seasonal_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and season: rounded mean and maximum, readings, and the station's rank in the season."""
    return A.seasonal_rank(*_inputs(spark, base_dir))


def hurricane_contrast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station, mean height in and out of hurricane season and the difference."""
    return A.hurricane_contrast(*_inputs(spark, base_dir))


def top_waves(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k highest readings at stations on real dates, with date, season, feet and record percentage."""
    rd, st = _inputs(spark, base_dir)
    return A.top_waves(rd, st, k)


def yearly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and year: rounded mean, three-year rolling mean and the year's rank."""
    return A.yearly_trend(*_inputs(spark, base_dir))


def best_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and calendar month: rounded mean, surfable readings and the month's rank."""
    return A.best_month(*_inputs(spark, base_dir))


def record_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station, the highest wave's gap to the surfable record in metres and feet, ranked by closeness."""
    return A.record_gap(*_inputs(spark, base_dir))


def quarterly_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and quarter: surfable share and the station's rank in the quarter."""
    return A.quarterly_frequency(*_inputs(spark, base_dir))


def mean_height_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unrounded mean of plausible heights (below 30 m) per location as given."""
    return A.mean_height_by_location(readings(prepare(spark), base_dir))


def monthly_climatology(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unrounded mean of plausible heights per location and calendar month."""
    return A.monthly_climatology(readings(prepare(spark), base_dir))


def rank_within_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid reading with its height rank in its location (ties share, next skips)."""
    return A.rank_within_location(readings(prepare(spark), base_dir))


def spark_location_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distributed transform job: enriched valid readings with their height rank
    and the per-location summary, both saved as CSV with a header (replacing earlier
    output); the saved summary is returned."""
    rd = readings(prepare(spark), base_dir)
    out = job_dir(spark, "spark_transform", base_dir)
    ranked = A.rank_within_location(rd)
    enriched = R.enrich_readings(ranked)
    sinks.write_csv(enriched, f"{out}/buoy_transformed")
    summary = A.location_summary(rd)
    sinks.write_csv(summary, f"{out}/location_summary")
    return sinks.read_csv(spark, f"{out}/location_summary", LOCATION_SUMMARY_SCHEMA)


LOCATION_SUMMARY_SCHEMA = (
    "location string, total_readings bigint, max_wave_height_m double, avg_wave_height_m double, "
    "max_wave_height_ft double, max_pct_of_nazare double, surfable_readings bigint, surfable_pct double, rank int"
)


def quake_depth_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counted quakes per station and source-depth band with their magnitudes."""
    from swellkit.operators import monitoring as MON

    return MON.quake_depth_profile(station_quake_pairs(spark, base_dir))
