"""Cleaning raw feeds into typed tables: buoy archive lines, storm event lines and
the record-wave list. Each parser is a set of column expressions over rows of
lines, so it runs in parallel over every file and never collects a file."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from swellkit.functions import columns as C
from swellkit.operators.readings import READING_COLUMNS
from swellkit.settings import DEFAULTS, Settings
from swellkit.sources.tables import bounded_broadcast

# File names of landed archives: {buoy}h{year}.txt.gz inside batch folders.
BUOY_FILE_PATTERN = r"^(.*)h([0-9]{4})\.txt\.gz$"
# Yearly storm releases: StormEvents_details-ftp_v1.0_d{year}_c{yyyymmdd}.csv
STORM_FILE_PATTERN = r"^StormEvents_details-ftp_v1\.0_d([0-9]{4})_"
# Column names of a storm release, in file order.
STORM_HEADER = [
    "YEAR", "MONTH", "BEGIN_YEARMONTH", "BEGIN_DAY", "STATE", "STATE_FIPS", "EPISODE_ID", "EVENT_ID",
    "CZ_TYPE", "CZ_FIPS", "CZ_NAME", "WFO", "EVENT_TYPE", "BEGIN_DATE_TIME", "END_DATE_TIME",
    "INJURIES_DIRECT", "INJURIES_INDIRECT", "DEATHS_DIRECT", "DEATHS_INDIRECT", "DAMAGE_PROPERTY",
    "DAMAGE_CROPS", "SOURCE", "MAGNITUDE", "MAGNITUDE_TYPE", "EVENT_NARRATIVE",
]
STORM_COLUMNS = ["location", "year", "month", "event_type", "state", "magnitude", "deaths_direct", "source"]


def base_name(path) -> "F.Column":
    return F.regexp_extract(C.col(path), r"([^/]*)$", 1)


def buoy_file_parts(files: DataFrame) -> DataFrame:
    """Buoy id and year from each archive file's base name (NULL when it does not
    match), and the landing batch from the folder name."""
    name = base_name("file_name")
    matched = name.rlike(BUOY_FILE_PATTERN)
    batch = F.regexp_extract("file_name", r"batch=([^/]*)", 1)
    return files.withColumns(
        {
            "buoy": F.when(matched, F.regexp_extract(name, BUOY_FILE_PATTERN, 1)),
            "year": F.when(matched, F.regexp_extract(name, BUOY_FILE_PATTERN, 2).cast("int")),
            "batch": F.when(F.col("file_name").contains("batch="), batch),
        }
    )


def _station_buoys(stations: DataFrame, settings: Settings) -> DataFrame:
    dim = stations.filter(F.col("buoy_id").isNotNull()).select(
        F.col("buoy_id").alias("buoy"), F.col("station_key")
    )
    return bounded_broadcast(dim, settings=settings)


def buoy_file_inventory(lines: DataFrame, stations: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """One row per landed archive file: batch, buoy, year, owning station, line
    counts and whether the clean job reads it."""
    per_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("line_no") >= F.lit(2)).alias("data_lines"),
    )
    parts = buoy_file_parts(per_file)
    joined = parts.join(_station_buoys(stations, settings), "buoy", "left")
    in_range = (
        F.col("station_key").isNotNull()
        & F.col("year").between(settings.buoy_first_year, settings.buoy_last_year)
    )
    return joined.select(
        "file_name",
        "batch",
        "buoy",
        "year",
        "station_key",
        "line_count",
        "data_lines",
        F.coalesce(in_range, F.lit(False)).alias("in_range"),
    )


def select_buoy_files(lines: DataFrame, stations: DataFrame, first_year: int, last_year: int, settings: Settings) -> DataFrame:
    """Lines of the archive files that belong to a station and lie in the year range,
    tagged with the station key and the landing batch: buoy and year come from each line's file name and
    the station buoys are broadcast after a size check, so the lines are scanned
    once and never shuffled."""
    parts = buoy_file_parts(lines).filter(F.col("year").between(first_year, last_year))
    chosen = parts.join(_station_buoys(stations, settings), "buoy", "inner")
    return chosen.withColumnRenamed("station_key", "location").drop("buoy", "year")


def parse_buoy_lines(lines: DataFrame, settings: Settings = DEFAULTS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Archive data lines to readings, with the columns of the lines named in ``keep``.

    Lines 0 and 1 of a file are headers. A line splits on runs of white space and
    needs 9 tokens. Tokens 0-4 are the time parts, 6 wind, 8 height, 9 period
    (optional). ``MM`` is missing; any other used token that is not a plain number
    drops the line (this also removes repeated headers). Heights, periods and winds
    at or above their limits become NULL and the row stays.
    """
    parsed = lines.filter(F.col("line_no") >= F.lit(2)).select(
        "location", *keep, C.with_tokens("line", C.parse_reading_tokens).alias("_p")
    )
    kept = parsed.filter(F.col("_p.ok"))
    return kept.select(
        "location",
        *keep,
        F.col("_p.year").alias("year"),
        F.col("_p.month").alias("month"),
        F.col("_p.day").alias("day"),
        F.col("_p.hour").alias("hour"),
        F.col("_p.minute").alias("minute"),
        C.below("_p.wave_height_m", settings.max_height_m).alias("wave_height_m"),
        C.below("_p.dominant_period_sec", settings.max_period_s).alias("dominant_period_sec"),
        C.below("_p.wind_speed_ms", settings.max_wind_ms).alias("wind_speed_ms"),
        F.lit("NOAA_NDBC").alias("source"),
    )


def clean_buoy_archive(
    lines: DataFrame,
    stations: DataFrame,
    first_year: int | None = None,
    last_year: int | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """The clean readings table from landed archive lines."""
    a = settings.buoy_first_year if first_year is None else first_year
    b = settings.buoy_last_year if last_year is None else last_year
    return parse_buoy_lines(select_buoy_files(lines, stations, a, b, settings), settings).select(*READING_COLUMNS)


def _strip_unquote(field) -> "F.Column":
    stripped = F.regexp_replace(field, r"^\s+|\s+$", "")
    return F.regexp_replace(stripped, '"', "")


def clean_storms_positional(lines: DataFrame) -> DataFrame:
    """The positional storm cleaner: split on every comma (quotes ignored), trim,
    drop double quotes; fields 0, 1, 4, 12, 17 and 22. Values stay text."""
    f = F.split(F.col("line"), ",", -1)
    n = F.size(f)
    kept = lines.withColumn("_f", f).filter(n >= F.lit(13))
    n = F.size("_f")

    def g(i: int):
        return _strip_unquote(F.get(F.col("_f"), i))

    return kept.select(
        g(0).alias("year"),
        g(1).alias("month"),
        g(4).alias("state"),
        g(12).alias("event_type"),
        F.when(n >= F.lit(18), g(17)).alias("deaths_direct"),
        F.when(n >= F.lit(23), g(22)).alias("magnitude"),
        F.lit("NOAA_STORM_EVENTS").alias("source"),
    )


def pick_yearly_files(lines: DataFrame, first_year: int | None = None, last_year: int | None = None,
                      settings: Settings = DEFAULTS) -> DataFrame:
    """One release per year: the smallest file name (binary order) among names of
    the yearly release pattern, within the year range."""
    a = settings.storm_first_year if first_year is None else first_year
    b = settings.storm_last_year if last_year is None else last_year
    names = lines.select("file_name").distinct().filter(F.col("file_name").rlike(STORM_FILE_PATTERN))
    years = names.withColumn("year", F.regexp_extract("file_name", STORM_FILE_PATTERN, 1).cast("int"))
    return years.filter(F.col("year").between(a, b)).groupBy("year").agg(F.min("file_name").alias("file_name"))


def parse_storm_csv(lines: DataFrame) -> DataFrame:
    """Storm lines parsed as CSV with double-quote quoting; rows with fewer than 13
    fields drop. An empty event type is an empty string."""
    schema = ", ".join(f"{name} string" for name in STORM_HEADER)
    opts = {"quote": '"', "escape": '"', "nullValue": "\u0000", "mode": "PERMISSIVE"}
    parsed = lines.withColumn("_r", F.from_csv(F.col("line"), schema, opts))
    # A quote left open ends with its line.
    outside_quotes = F.regexp_replace("line", '"(?:[^"]|"")*+(?:"|$)', "")
    kept = parsed.filter(F.regexp_count(outside_quotes, F.lit(",")) >= F.lit(12))
    ym = F.col("_r.BEGIN_YEARMONTH")
    return kept.select(
        F.substring(ym, 1, 4).alias("year"),
        F.substring(ym, 5, 2).alias("month"),
        F.coalesce(F.trim(F.col("_r.EVENT_TYPE")), F.lit("")).alias("event_type"),
        F.trim(F.col("_r.STATE")).alias("state"),
        F.nullif(F.col("_r.MAGNITUDE"), F.lit("")).alias("magnitude"),
        F.nullif(F.col("_r.DEATHS_DIRECT"), F.lit("")).alias("deaths_direct"),
    )


def storms_at_stations(events: DataFrame, stations: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Each parsed storm row once per station of its state (equi-join on the
    upper-cased state name)."""
    dim = bounded_broadcast(
        stations.select(F.col("station_key").alias("location"), F.upper("state").alias("_state")), settings=settings
    )
    joined = events.join(dim, events["state"] == dim["_state"], "inner")
    return joined.withColumn("source", F.lit("NOAA_STORM_EVENTS")).select(*STORM_COLUMNS)


def clean_storms(lines: DataFrame, stations: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Storm rows of the chosen yearly releases, by station."""
    picked = bounded_broadcast(pick_yearly_files(lines, settings=settings).select("file_name"), settings=settings)
    body = lines.join(picked, "file_name", "left_semi").filter(F.col("line_no") > F.lit(0))
    return storms_at_stations(parse_storm_csv(body), stations, settings)


def names_in(text: "F.Column", names: list[str]) -> "F.Column":
    """The distinct ``names`` that occur anywhere in a text, overlapping ones included.

    One search looks for all names at each character, so WEST VIRGINIA also gives VIRGINIA.
    Of names that start at the same character it finds one; a name that begins with another
    one is therefore looked for in a search of its own.
    """
    searches: list[list[str]] = []
    for name in sorted(names):
        free = next((s for s in searches if not name.startswith(s[-1])), None)
        if free is None:
            searches.append(free := [])
        free.append(name)
    patterns = ["(?=(" + "|".join(map(re.escape, s)) + "))" for s in searches]
    found = [F.regexp_extract_all(text, F.lit(p), F.lit(1)) for p in patterns]
    return F.array_distinct(F.concat(*found)) if found else F.array().cast("array<string>")


def storms_by_location(lines: DataFrame, stations: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Raw storm lines paired with every station whose state name occurs anywhere
    in the line, ignoring case.

    The state names, one per state, are searched for in each line; an equi-join then
    leads from the names found to the stations.
    """
    dim = stations.select(F.col("station_key").alias("location"), F.upper("state").alias("_state"))
    names = [r[0] for r in dim.select("_state").where("_state IS NOT NULL").distinct().collect()]
    body = lines.filter(F.col("line_no") != F.lit(0))
    hits = body.withColumn("_state", F.explode(names_in(F.upper("line"), names)))
    return hits.join(bounded_broadcast(dim, settings=settings), "_state").select("location", "file_name", "line_no", "line")


BENCHMARK_COLUMNS = [
    "benchmark_key", "name", "location", "year", "wave_height_ft", "wave_height_m",
    "cause", "cause_type", "surfable", "surfer", "notes",
]


def clean_record_waves(record_waves: DataFrame) -> DataFrame:
    """The benchmark table: every record wave, an unknown surfer as 'N/A', a source
    tag and ids 1..n in key order (the list is a handful of rows)."""
    w = Window.orderBy(F.col("benchmark_key").asc())
    return record_waves.select(
        F.row_number().over(w).cast("int").alias("benchmark_id"),
        *[F.coalesce(F.col("surfer"), F.lit("N/A")).alias("surfer") if c == "surfer" else F.col(c) for c in BENCHMARK_COLUMNS],
        F.lit("HARDCODED_RESEARCH").alias("source"),
    )
