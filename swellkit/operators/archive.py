"""Merging yearly archive files that land again into one current reading per station and time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swellkit.operators import cleaning as CL
from swellkit.session import cut_lineage
from swellkit.settings import DEFAULTS, Settings
from swellkit.sources.tables import bounded_broadcast
from swellkit.sources.versions import VersionedTables

TIME_KEY = ["location", "year", "month", "day", "hour", "minute"]
MEASURES = ["wave_height_m", "dominant_period_sec", "wind_speed_ms"]
CURRENT_SCHEMA = (
    "location string, year int, month int, day int, hour int, minute int, "
    f"newest struct<batch:string,file_name:string,line_no:int,{','.join(f'{m}:double' for m in MEASURES)}>, versions bigint"
)
READINGS, FILES = "readings", "files"
#: Stored readings are split by year and into this many groups of stations, so a late file
#: rewrites a small part of its year however many stations there are.
STATION_GROUPS = 16


def archive_candidates(chosen: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Clean readings of archive lines, one for each station and time with its ``newest``
    version and the number of them."""
    parsed = CL.parse_buoy_lines(chosen, settings, keep=("batch", "file_name", "line_no"))
    return parsed.groupBy(*TIME_KEY).agg(
        F.max(F.struct("batch", "file_name", "line_no", *MEASURES)).alias("newest"), F.count(F.lit(1)).alias("versions")
    )


def merge_archive(tables: VersionedTables, lines: DataFrame, stations: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Apply the archive files in ``lines`` that were not applied before, and return the
    current readings.

    The reading of the greatest batch (no batch is lowest), file name and line stands for a
    station and time, taken whole; ``versions`` counts all of them. Both can be merged in any
    order, so batches may be applied one by one, reversed or at once. Only the partitions that
    new files touch are written again, and the record of applied files is saved with them: a run
    that stops midway has applied nothing, and one that is repeated finds nothing to do.
    """
    applied = bounded_broadcast(tables.read(FILES, "file_name string"), settings=settings)
    chosen = CL.select_buoy_files(lines, stations, settings.buoy_first_year, settings.buoy_last_year, settings)
    fresh = chosen.join(applied, "file_name", "left_anti")
    files = fresh.select("file_name").distinct().withColumn("version", F.lit(tables.version + 1))
    if tables.stage(FILES, files, "version"):
        part = F.concat_ws("-", "year", F.pmod(F.hash("location"), F.lit(STATION_GROUPS))).alias("part")
        found = cut_lineage(archive_candidates(fresh, settings).select("*", part))
        touched = [r[0] for r in found.select("part").distinct().collect()]
        stored = tables.read(READINGS, CURRENT_SCHEMA, touched).select("*", part)
        merged = found.unionByName(stored).groupBy(*TIME_KEY, "part").agg(F.max("newest").alias("newest"), F.sum("versions").alias("versions"))
        tables.stage(READINGS, merged, "part")
        tables.commit()
    current = tables.read(READINGS, CURRENT_SCHEMA)
    return current.select(*TIME_KEY, *[F.col(f"newest.{m}").alias(m) for m in MEASURES], "newest.batch", "versions")
