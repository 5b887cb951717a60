"""Row-level operators over buoy readings: validity, enrichment, calendar tags and
the join to the station dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swellkit.functions import columns as C
from swellkit.settings import DEFAULTS, Settings
from swellkit.sources.tables import bounded_broadcast

READING_COLUMNS = [
    "location",
    "year",
    "month",
    "day",
    "hour",
    "minute",
    "wave_height_m",
    "dominant_period_sec",
    "wind_speed_ms",
    "source",
]

READING_SCHEMA = (
    "location string, year int, month int, day int, hour int, minute int, "
    "wave_height_m double, dominant_period_sec double, wind_speed_ms double, source string"
)


def valid_readings(readings: DataFrame, strict: bool = False, settings: Settings = DEFAULTS) -> DataFrame:
    """Readings that carry a height; ``strict`` also drops heights at or above the
    reporting limit."""
    cond = F.col("wave_height_m").isNotNull()
    if strict:
        cond = cond & (F.col("wave_height_m") < F.lit(settings.max_height_m))
    return readings.filter(cond)


def enrich_readings(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Feet, record-wave percentages and the surfable flag, rounded half up.

    The one expression set the batch, streaming and forecasting jobs share; it
    expects valid rows.
    """
    h = F.col("wave_height_m")
    return readings.withColumns(
        {
            "wave_height_ft": C.round_half_up(C.feet(h, settings)),
            "pct_of_nazare": C.round_half_up(C.pct_of(h, settings.nazare_height_m)),
            "pct_of_lituya": C.round_half_up(C.pct_of(h, settings.lituya_height_m)),
            "is_surfable": C.yes_no(C.is_surfable(h, settings)),
        }
    )


def tag_calendar(readings: DataFrame, flags: str = "int", settings: Settings = DEFAULTS) -> DataFrame:
    """Season, quarter and hurricane-season flag from the month.

    ``flags='int'`` gives the flag as 0/1 (the forecasting encoding), ``'yes_no'`` as
    'Yes'/'No' (the table encoding).
    """
    hurricane = C.in_hurricane_season("month", settings)
    flag = hurricane.cast("int") if flags == "int" else C.yes_no(hurricane)
    return readings.withColumns(
        {
            "season": C.season("month", settings),
            "quarter": C.quarter("month"),
            "is_hurricane_season": flag,
        }
    )


def wide_readings(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Valid readings enriched and tagged, the row set of the partitioned wide table."""
    return tag_calendar(enrich_readings(valid_readings(readings), settings), flags="yes_no", settings=settings)


def station_dimension(stations: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The station columns the reading joins need, broadcast after a size check."""
    dim = stations.select(
        F.col("station_id"),
        F.col("station_key"),
        F.col("name").alias("location_name"),
        "state",
        "region",
        "lat",
        "lon",
        "buoy_id",
    )
    return bounded_broadcast(dim, settings=settings)


def at_stations(readings: DataFrame, stations: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Readings whose location is exactly a station key, with the station's name,
    state and region; other rows are dropped (an inner join to a broadcast
    dimension, so the readings are never shuffled)."""
    dim = station_dimension(stations, settings).select("station_id", "station_key", "location_name", "state", "region")
    return readings.join(dim, readings["location"] == dim["station_key"], "inner").drop("station_key")


def name_stations(aggregated: DataFrame, stations: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Keep aggregated rows whose ``location`` is exactly a station key and add the
    station's name as ``location_name``. Aggregating before this join means the
    station lookup runs once per group, not once per reading."""
    dim = station_dimension(stations, settings).select("station_key", "location_name")
    return aggregated.join(dim, aggregated["location"] == dim["station_key"], "inner").drop("station_key")


def with_calendar_date(readings: DataFrame) -> DataFrame:
    """Adds ``date`` and drops rows whose year, month and day form no real date."""
    return readings.withColumn("date", C.calendar_date("year", "month", "day")).filter(F.col("date").isNotNull())


def star_join_readings(readings: DataFrame, stations: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The wide star view: each reading at a known station on a real date, with
    station attributes and calendar tags. NULL heights and repeats are kept."""
    joined = with_calendar_date(at_stations(readings, stations, settings))
    tagged = tag_calendar(joined, flags="yes_no", settings=settings)
    return tagged.select(
        "location",
        "location_name",
        "state",
        "region",
        "date",
        "year",
        "month",
        "hour",
        "minute",
        "season",
        "quarter",
        "is_hurricane_season",
        "wave_height_m",
        "dominant_period_sec",
        "wind_speed_ms",
        "source",
    )


def union_readings(history: DataFrame, *others: DataFrame) -> DataFrame:
    """Union all of reading sets by column name, without de-duplication."""
    out = history.select(*READING_COLUMNS)
    for other in others:
        out = out.unionByName(other.select(*READING_COLUMNS))
    return out
