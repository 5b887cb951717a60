"""Warehouse jobs: the stored star schema, table checks, zone publishing and the
partitioned wide table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swellkit.operators import analytics as A
from swellkit.operators import cleaning as CL
from swellkit.operators import quakes as Q
from swellkit.operators import readings as R
from swellkit.operators import scoring as S
from swellkit.operators import warehouse as W
from swellkit.plans import batch, ingest
from swellkit.session import job_dir, prepare, resumable_dir
from swellkit.settings import DEFAULTS, Settings
from swellkit.sources import sinks
from swellkit.sources.tables import quake_events, read_table, readings, stations
from swellkit.sources.versions import VersionedTables


def dim_location_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """The location dimension: one row per station."""
    return W.dim_location(stations(prepare(spark), base_dir))


def fact_wave_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reading fact: every reading keyed to its station and day, with record percentages."""
    prepare(spark)
    return W.fact_wave_events(readings(spark, base_dir), stations(spark, base_dir))


STAR_SCHEMAS = {
    "dim_location": W.DIM_LOCATION_SCHEMA,
    "dim_cause": W.DIM_CAUSE_SCHEMA,
    "dim_benchmark": W.DIM_BENCHMARK_SCHEMA,
    "dim_date": W.DIM_DATE_SCHEMA,
    "wave_events": W.FACT_SCHEMA,
}


def _star_frames(spark: SparkSession, base_dir: str, settings: Settings) -> dict[str, DataFrame]:
    rd, st = readings(spark, base_dir), stations(spark, base_dir)
    return {
        "dim_location": W.dim_location(st),
        "dim_cause": W.dim_cause(spark),
        "dim_benchmark": CL.clean_record_waves(read_table(spark, base_dir, "record_waves")).drop("source"),
        "dim_date": W.dim_date(W.reading_year_bounds(rd), settings),
        "wave_events": W.fact_wave_events(rd, st, settings),
    }


def star_schema_build(spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Store the four dimensions and the reading fact with declared schemas, register
    them as catalog tables (replacing earlier ones) and report their row counts.

    The calendar spans the readings' first to last year, so no reading date falls
    outside it.
    """
    frames = _star_frames(prepare(spark), base_dir, settings)
    root = job_dir(spark, "star_schema", base_dir)
    counts = []
    for name, declared in STAR_SCHEMAS.items():
        path, schema = f"{root}/{name}", StructType.fromDDL(declared)
        frames[name].to(schema).write.mode("overwrite").parquet(path)
        sinks.register_table(spark, name, path, schema=schema)
        stored = spark.table(name)
        counts.append(W.table_count(stored, name, "location_id" if name == "wave_events" else None))
    return W.union_all(counts)


def star_schema_keys(spark: SparkSession, base_dir: str, database: str = "star", settings: Settings = DEFAULTS) -> DataFrame:
    """Load the star schema, its readings numbered by ``event_id``, into declared tables of a
    database and count the rows that break each primary and foreign key. They stay in."""
    frames = _star_frames(prepare(spark), base_dir, settings)
    frames["wave_events"] = frames["wave_events"].withColumn("event_id", F.monotonically_increasing_id())
    root = f"{job_dir(spark, 'star_schema_keys', base_dir)}/{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    tables = {}
    for name, declared in STAR_SCHEMAS.items():
        schema = StructType.fromDDL(f"event_id bigint, {declared}" if name == "wave_events" else declared)
        frames[name].to(schema).write.parquet(f"{root}/{name}")
        sinks.register_table(spark, f"{database}.{name}", f"{root}/{name}", schema=schema)
        tables[name] = spark.table(f"{database}.{name}")
    primary = {"dim_location": "location_id", "dim_cause": "cause_id", "dim_date": "date_id", "dim_benchmark": "benchmark_id", "wave_events": "event_id"}
    foreign = {"location_id": "dim_location", "date_id": "dim_date"}
    return W.union_all(
        [W.key_report(tables[t], t, key) for t, key in primary.items()]
        + [W.key_report(tables["wave_events"], "wave_events", key, tables[dim]) for key, dim in foreign.items()]
    )


def processed_tables_load(spark: SparkSession, base_dir: str, mode: str = "replace") -> DataFrame:
    """The clean buoy, storm, quake and record-wave tables and the scores as named catalog
    tables. ``mode`` 'replace' leaves exactly this run's rows, 'append' adds them to what
    is stored. Reports the rows written and the rows each table then holds."""
    write_mode = {"replace": "overwrite", "append": "append"}[mode]
    prepare(spark)
    frames = {
        "buoy_data_clean": ingest.buoy_archive_clean(spark, base_dir),
        "storm_data_clean": ingest.storm_ingest(spark, base_dir),
        "seismic_data_clean": batch.seismic_ingest(spark, base_dir),
        "benchmarks_clean": ingest.record_waves_clean(spark, base_dir).drop("benchmark_id"),
        "surf_scores": ingest.raw_to_surf_score(spark, base_dir),
    }
    root = resumable_dir(spark, "processed_tables", base_dir)
    reports = []
    for name, frame in frames.items():
        path = f"{root}/{name}"
        frame.write.mode(write_mode).parquet(path)
        sinks.register_table(spark, name, path, schema=frame.schema)
        reports.append((name, frame.count(), spark.table(name).count()))
    return spark.createDataFrame(reports, "table_name string, loaded_rows bigint, row_count bigint")


def table_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of the loaded input tables and the distinct locations of the readings."""
    prepare(spark)
    return W.union_all(
        [
            W.table_count(stations(spark, base_dir), "stations"),
            W.table_count(read_table(spark, base_dir, "record_waves"), "record_waves"),
            W.table_count(readings(spark, base_dir), "wave_readings", "location"),
            W.table_count(quake_events(spark, base_dir), "quake_events"),
        ]
    )


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violation counts of the data assertions, one row per table and rule."""
    prepare(spark)
    return W.quality_report(
        stations(spark, base_dir),
        readings(spark, base_dir),
        quake_events(spark, base_dir),
        read_table(spark, base_dir, "record_waves"),
    )


WIDE_SCHEMA = (
    "year int, month int, day int, hour int, minute int, wave_height_m double, dominant_period_sec double, "
    "wind_speed_ms double, source string, wave_height_ft double, pct_of_nazare double, pct_of_lituya double, "
    "is_surfable string, season string, quarter int, is_hurricane_season string, location string"
)
WIDE_COLUMNS = R.READING_COLUMNS + [
    "wave_height_ft", "pct_of_nazare", "pct_of_lituya", "is_surfable", "season", "quarter", "is_hurricane_season",
]


def wide_readings_etl(spark: SparkSession, base_dir: str, table_name: str = "buoy_data_transformed") -> DataFrame:
    """Valid readings enriched and tagged, stored partitioned by location and
    registered as a catalog table."""
    prepare(spark)
    path = job_dir(spark, "wide_readings", base_dir)
    wide = R.wide_readings(readings(spark, base_dir)).select(*WIDE_COLUMNS)
    sinks.write_partitioned(wide, path, "location")
    sinks.register_partitioned_table(spark, table_name, path, WIDE_SCHEMA, "location")
    return spark.table(table_name).select(*WIDE_COLUMNS)


def _zone_datasets(spark: SparkSession, base_dir: str, settings: Settings) -> list[tuple[str, str, object]]:
    """(zone, dataset, builder) for everything published; builders are lazy so a
    dataset whose inputs are missing can be skipped."""
    def raw(name):
        return lambda: read_table(spark, base_dir, name)

    def st():
        return stations(spark, base_dir)

    def clean_readings():
        return CL.clean_buoy_archive(read_table(spark, base_dir, "buoy_lines"), st(), settings=settings)

    def seismic():
        return Q.station_quakes(quake_events(spark, base_dir), st(), settings).select("location", *Q.QUAKE_COLUMNS, "source")

    def scores():
        return S.surf_score_from_tables(readings(spark, base_dir), st(), quake_events(spark, base_dir), settings)

    return [
        ("raw", "buoy_lines", raw("buoy_lines")),
        ("raw", "storm_lines", raw("storm_lines")),
        ("raw", "quake_events", raw("quake_events")),
        ("raw", "record_waves", raw("record_waves")),
        ("processed", "buoy_data_clean", clean_readings),
        ("processed", "storm_data_clean", lambda: CL.clean_storms(read_table(spark, base_dir, "storm_lines"), st(), settings)),
        ("processed", "seismic_data_clean", seismic),
        ("processed", "benchmarks_clean", lambda: CL.clean_record_waves(read_table(spark, base_dir, "record_waves")).drop("benchmark_id")),
        ("processed", "surf_scores", scores),
        ("final", "spark_buoy_transformed", lambda: R.enrich_readings(R.valid_readings(readings(spark, base_dir)))),
        ("final", "spark_location_summary", lambda: A.location_summary(readings(spark, base_dir))),
    ]


def zones(spark: SparkSession, base_dir: str) -> VersionedTables:
    """The published zones; a dataset is the table ``{zone}/{dataset}``."""
    return VersionedTables(spark, job_dir(spark, "zones", base_dir))


def publish_zones(spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Write raw, processed and final datasets under ``{zone}/{dataset}`` and report,
    per dataset, the rows and files written. A dataset whose inputs are missing is
    skipped, not an error. The release becomes current as a whole once everything is
    written; a run that stops before leaves the last one as it was."""
    prepare(spark)
    release = zones(spark, base_dir)
    reports = []
    for zone, name, build in _zone_datasets(spark, base_dir, settings):
        try:
            df = build()
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                continue
            raise
        stored = spark.read.parquet(release.replace(f"{zone}/{name}", df))
        reports.append(
            stored.select(F.col("_metadata.file_path").alias("_f")).agg(
                F.lit(zone).alias("zone"),
                F.lit(name).alias("dataset"),
                F.count(F.lit(1)).alias("row_count"),
                F.count_distinct("_f").alias("file_count"),
            )
        )
    release.commit()
    return W.union_all(reports)


def station_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and year: readings stored, share with a height, months without
    readings."""
    from swellkit.operators import monitoring as MON

    prepare(spark)
    return MON.station_coverage(readings(spark, base_dir), stations(spark, base_dir))


def live_feed_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and send day: envelopes, redeliveries and send-to-arrival delays."""
    from swellkit.operators import monitoring as MON

    prepare(spark)
    return MON.live_feed_delay(read_table(spark, base_dir, "live_envelopes"), stations(spark, base_dir))


def storm_event_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station, year and event type: storm events, direct deaths and largest
    magnitude, from the chosen yearly storm releases."""
    from swellkit.operators import monitoring as MON

    prepare(spark)
    storms = CL.clean_storms(read_table(spark, base_dir, "storm_lines"), stations(spark, base_dir))
    return MON.storm_event_summary(storms)


def monthly_hazard_overlay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and month with readings: mean wave height, storm events and
    counted earthquakes of the month."""
    from swellkit.operators import monitoring as MON

    prepare(spark)
    st = stations(spark, base_dir)
    storms = CL.clean_storms(read_table(spark, base_dir, "storm_lines"), st)
    pairs = Q.station_quakes(quake_events(spark, base_dir), st)
    return MON.monthly_hazard_overlay(readings(spark, base_dir), storms, pairs, st)


def storm_quake_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station, the mean height of months with storms, with counted earthquakes, with
    both and with neither, and how far each lies from the quiet months."""
    from swellkit.operators import monitoring as MON

    prepare(spark)
    st, lines = stations(spark, base_dir), read_table(spark, base_dir, "storm_lines")
    pairs = Q.station_quakes(quake_events(spark, base_dir), st)
    years = CL.pick_yearly_files(lines).select("year")
    return MON.storm_quake_overlap(readings(spark, base_dir), CL.clean_storms(lines, st), pairs, st, years)
