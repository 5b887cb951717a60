"""Storm jobs: yearly releases as typed events, and the waves that follow storms."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from swellkit.operators import cleaning as CL
from swellkit.operators import spells as SP
from swellkit.operators import storms as ST
from swellkit.plans.batch import seismic_ingest
from swellkit.session import job_dir, prepare
from swellkit.sources.sinks import store_run
from swellkit.sources.tables import read_table, readings, stations, table_path


def storm_release_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chosen yearly storm releases, stored as gzipped CSV files, read by their
    header lines and stored again as typed events."""
    lines = read_table(prepare(spark), base_dir, "storm_lines")
    picked = CL.pick_yearly_files(lines)
    folder = job_dir(spark, "storm_releases", table_path(base_dir, "storm_lines"))
    path = f"{folder}/csv/{uuid.uuid4().hex}"
    ST.write_releases(lines, picked, path)
    # One header a year.
    headers = lines.where("line_no = 0").join(picked, "file_name").select("year", "line").dropDuplicates(["year"]).collect()
    return store_run(ST.storm_events(ST.read_releases(spark, path, [tuple(h) for h in headers])), f"{folder}/events")


def storm_wave_response(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and storm type, wave heights during and after storms beside all others."""
    years = CL.pick_yearly_files(read_table(prepare(spark), base_dir, "storm_lines")).select("year")
    return ST.storm_wave_response(readings(spark, base_dir), storm_release_load(spark, base_dir), stations(spark, base_dir), years)


def wave_spell_causes(spark: SparkSession, base_dir: str, max_gap_hours: int = 24, hours_after: int = 72) -> DataFrame:
    """Each station's spells of surfable waves with the storm, earthquake or usual swell behind them."""
    years = CL.pick_yearly_files(read_table(prepare(spark), base_dir, "storm_lines")).select("year")
    sites = stations(spark, base_dir)
    usable = ST.usable_readings(readings(spark, base_dir), sites, years)
    causes = SP.cause_periods(storm_release_load(spark, base_dir), seismic_ingest(spark, base_dir), sites, hours_after)
    return SP.wave_spells(usable, causes, sites, max_gap_hours)
