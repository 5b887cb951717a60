"""Ingest jobs: landed raw files to clean tables, and the raw-to-score batch flow."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from swellkit.operators import archive as AR
from swellkit.operators import cleaning as CL
from swellkit.operators import history as HI
from swellkit.operators import quakes as Q
from swellkit.operators import readings as R
from swellkit.operators import scoring as S
from swellkit.session import fingerprint, job_dir, prepare, resumable_dir, work_dir
from swellkit.settings import DEFAULTS, Settings
from swellkit.sources import sinks
from swellkit.sources.tables import quake_events, read_table, readings, stations, table_path
from swellkit.sources.versions import VersionedTables
from swellkit.streaming import decode


def buoy_archive_clean(spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Landed yearly buoy archives to the clean readings table, stored and read back."""
    prepare(spark)
    lines = read_table(spark, base_dir, "buoy_lines")
    clean = CL.clean_buoy_archive(lines, stations(spark, base_dir), settings=settings)
    return sinks.store_run(clean, job_dir(spark, "buoy_data_clean", base_dir))


def buoy_archive_merge(spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """One current reading per station and time while archive files land again: files that
    landed since the last run are merged into the stored table."""
    prepare(spark)
    tables = VersionedTables(spark, resumable_dir(spark, "buoy_archive", table_path(base_dir, "buoy_lines")))
    return AR.merge_archive(tables, read_table(spark, base_dir, "buoy_lines"), stations(spark, base_dir), settings)


def surf_score_history(spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The station leaderboard after each landed batch of archive files, brought up to date
    with the files that landed since the last run."""
    prepare(spark)
    landed = table_path(base_dir, "buoy_lines")
    tables = VersionedTables(spark, resumable_dir(spark, "surf_score_history", landed))
    st = stations(spark, base_dir)
    pairs = Q.station_quakes(quake_events(spark, base_dir), st, settings)
    catalogue = " ".join(fingerprint(spark, table_path(base_dir, t)) for t in ("quake_events", "stations"))
    return HI.update_score_history(tables, read_table(spark, base_dir, "buoy_lines"), st, pairs, catalogue, settings)


def buoy_file_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed buoy archive files with batch, buoy, year, station, line counts and whether the clean job reads them."""
    prepare(spark)
    return CL.buoy_file_inventory(read_table(spark, base_dir, "buoy_lines"), stations(spark, base_dir))


def storm_clean_positional(spark: SparkSession, base_dir: str) -> DataFrame:
    """Storm lines cleaned by comma position (quotes ignored), every line of every release."""
    return CL.clean_storms_positional(read_table(prepare(spark), base_dir, "storm_lines"))


def storm_yearly_file_pick(spark: SparkSession, base_dir: str) -> DataFrame:
    """One storm release per year: the smallest file name, years 2000-2023."""
    return CL.pick_yearly_files(read_table(prepare(spark), base_dir, "storm_lines")).select("year", "file_name")


STORM_TABLE_SCHEMA = (
    "location string, year string, month string, event_type string, state string, "
    "magnitude string, deaths_direct string, source string"
)


def storm_ingest(spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Storm events of the chosen yearly releases, per station, appended to the
    stored storm table. (state, year) slices already stored are skipped, so a rerun
    resumes an interrupted load and adds no duplicates."""
    prepare(spark)
    # One folder whatever lands: the stored slices show what is new.
    path = f"{work_dir(spark)}/storm_data_clean/{hashlib.sha1(base_dir.encode()).hexdigest()[:12]}"
    events = CL.clean_storms(read_table(spark, base_dir, "storm_lines"), stations(spark, base_dir), settings)
    try:
        stored = spark.read.schema(STORM_TABLE_SCHEMA).parquet(path)
        done = stored.select("state", "year").distinct()
        fresh = events.join(
            done,
            (events["state"].eqNullSafe(done["state"])) & (events["year"].eqNullSafe(done["year"])),
            "left_anti",
        )
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        fresh = events
    fresh.select(*CL.STORM_COLUMNS).write.mode("append").parquet(path)
    return spark.read.schema(STORM_TABLE_SCHEMA).parquet(path)


def storms_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw storm lines paired with every station whose state name the line mentions."""
    prepare(spark)
    return CL.storms_by_location(read_table(spark, base_dir, "storm_lines"), stations(spark, base_dir))


def record_waves_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean benchmark table and the numbered benchmark dimension, both stored."""
    prepare(spark)
    clean = CL.clean_record_waves(read_table(spark, base_dir, "record_waves"))
    stored = sinks.store_run(clean.drop("benchmark_id"), job_dir(spark, "benchmarks_clean", base_dir))
    dim = sinks.store_run(clean.drop("source"), job_dir(spark, "dim_benchmark", base_dir))
    return dim.join(stored.select("benchmark_key", "source"), "benchmark_key", "inner").select(
        "benchmark_id", *CL.BENCHMARK_COLUMNS, "source"
    )


def raw_to_surf_score(spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Raw archive lines and the quake catalogue to the ranked score table in one
    job: the clean readings and clean quake tables are stored, then scored."""
    prepare(spark)
    st = stations(spark, base_dir)
    clean = buoy_archive_clean(spark, base_dir, settings)
    pairs = Q.station_quakes(quake_events(spark, base_dir), st, settings)
    quakes_path = job_dir(spark, "seismic_data_clean", base_dir)
    stored_pairs = sinks.store_run(pairs.select("location", *Q.QUAKE_COLUMNS, "source"), quakes_path)
    scores = S.surf_score(S.score_components(clean, st, stored_pairs, settings), settings)
    return sinks.store_run(scores, job_dir(spark, "surf_scores_from_raw", base_dir))


def readings_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The readings saved as CSV with a header and read back with the declared schema."""
    prepare(spark)
    path = job_dir(spark, "readings_csv", base_dir)
    sinks.write_csv(readings(spark, base_dir).select(*R.READING_COLUMNS), path)
    return sinks.read_csv(spark, path, R.READING_SCHEMA)


def live_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings decoded from the live envelope table, redeliveries included."""
    env = read_table(spark, base_dir, "live_envelopes")
    return decode.envelope_readings(decode.decode_envelopes(env))


def union_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored readings plus readings decoded from the live envelopes, without de-duplication."""
    prepare(spark)
    return R.union_readings(readings(spark, base_dir), live_readings(spark, base_dir))


def live_surf_score(spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The flagship score over stored history plus live readings."""
    combined = union_readings(spark, base_dir)
    return S.surf_score_from_tables(combined, stations(spark, base_dir), quake_events(spark, base_dir), settings)
