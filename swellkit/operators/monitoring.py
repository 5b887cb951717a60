"""Monitoring views: how well the archive covers each station, how the live feed is
delivered, and what storms each station saw."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from swellkit.functions import columns as C
from swellkit.operators import readings as R
from swellkit.settings import DEFAULTS, Settings
from swellkit.sources.tables import bounded_broadcast
from swellkit.streaming import decode as D


def station_coverage(readings: DataFrame, stations: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per station (exact key) and year: readings stored, the share that carry a
    height, and the calendar months with no reading at all."""
    rows = R.at_stations(readings, stations, settings)
    agg = rows.groupBy("location", "year").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("wave_height_m").alias("_with_height"),
        F.count_distinct("month").alias("_months"),
    )
    return agg.select(
        "location",
        "year",
        "readings",
        C.round_half_up(F.col("_with_height") * F.lit(100.0) / F.col("readings")).alias("with_height_pct"),
        (F.lit(12) - F.col("_months")).cast("int").alias("months_without_readings"),
    )


def live_feed_delay(envelopes: DataFrame, stations: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per station and send day: envelopes received (every row of valid JSON with a
    readable send time), redeliveries (rows beyond one per sequence number), and the
    median and largest delay in seconds from sending to arrival."""
    parsed = envelopes.withColumn("_e", F.from_json("data", D.ENVELOPE_SCHEMA)).withColumn(
        "_sent", F.try_to_timestamp(F.col("_e.timestamp"))
    )
    rows = parsed.filter(F.col("_sent").isNotNull()).select(
        F.col("_e.location").alias("location"),
        F.to_date("_sent").alias("day"),
        "seq_no",
        (F.unix_micros("arrival_ts") - F.unix_micros("_sent")).cast("double").alias("_delay_us"),
    )
    keys = bounded_broadcast(stations.select(F.col("station_key").alias("location")), settings=settings)
    known = rows.join(keys, "location", "inner")
    agg = known.groupBy("location", "day").agg(
        F.count(F.lit(1)).alias("envelopes"),
        (F.count(F.lit(1)) - F.count_distinct("seq_no")).alias("redeliveries"),
        F.percentile(F.col("_delay_us"), F.lit(0.5)).alias("_median"),
        F.max("_delay_us").alias("_max"),
    )
    return agg.select(
        "location",
        "day",
        "envelopes",
        "redeliveries",
        (F.col("_median") / F.lit(1e6)).alias("median_delay_s"),
        (F.col("_max") / F.lit(1e6)).alias("max_delay_s"),
    )


def storm_event_summary(storms: DataFrame) -> DataFrame:
    """Per station, year and event type from the clean storm table: events, the sum
    of direct deaths where given as a whole number, and the largest magnitude where
    given as a number."""
    return storms.groupBy("location", "year", "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.col("deaths_direct").try_cast("long")).alias("deaths_direct"),
        F.max(F.col("magnitude").try_cast("double")).alias("max_magnitude"),
    )


# Depth bands of earthquake sources in km: shallow below 70, intermediate below 300,
# deep from 300; a source without a depth is 'unknown'.
DEPTH_BANDS = (("shallow", 70.0), ("intermediate", 300.0))


def quake_depth_profile(station_pairs: DataFrame) -> DataFrame:
    """Per station and depth band of the counted quakes: how many, and their mean
    and largest magnitude. Shallow sources are the ones able to raise tsunamis."""
    depth = F.col("depth_km")
    band = F.when(depth.isNull(), F.lit("unknown"))
    for name, limit in DEPTH_BANDS:
        band = band.when(depth < F.lit(limit), F.lit(name))
    band = band.otherwise(F.lit("deep"))
    return station_pairs.withColumn("depth_band", band).groupBy("location", "depth_band").agg(
        F.count(F.lit(1)).alias("quakes"),
        F.avg("magnitude").alias("avg_magnitude"),
        F.max("magnitude").alias("max_magnitude"),
    )


def monthly_hazard_overlay(
    readings: DataFrame, storms: DataFrame, station_pairs: DataFrame, stations: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Per station and month with valid readings: the readings, their mean height,
    and the storm events and counted earthquakes of that month (0 when none).

    All three inputs are aggregated to (station, year, month) before they meet, so
    the joins see one row per station-month.
    """
    valid = R.valid_readings(readings)
    waves = valid.groupBy("location", "year", "month").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("wave_height_m").alias("avg_wave_height_m")
    )
    waves = R.name_stations(waves, stations, settings).drop("location_name")
    storm_months = storms.select(
        "location",
        F.col("year").try_cast("int").alias("year"),
        F.col("month").try_cast("int").alias("month"),
    ).groupBy("location", "year", "month").agg(F.count(F.lit(1)).alias("storm_events"))
    quake_months = station_pairs.select(
        "location", F.year("time").alias("year"), F.month("time").alias("month")
    ).groupBy("location", "year", "month").agg(F.count(F.lit(1)).alias("quakes"))
    keys = ["location", "year", "month"]
    joined = waves.join(storm_months, keys, "left").join(quake_months, keys, "left")
    return joined.select(
        *keys,
        "readings",
        "avg_wave_height_m",
        F.coalesce(F.col("storm_events"), F.lit(0).cast("long")).alias("storm_events"),
        F.coalesce(F.col("quakes"), F.lit(0).cast("long")).alias("quakes"),
    )


def storm_quake_overlap(
    readings: DataFrame, storms: DataFrame, station_pairs: DataFrame, stations: DataFrame, storm_years: DataFrame
) -> DataFrame:
    """Per station and group of months ('both', 'storm', 'quake', 'neither'): the months,
    the mean of their mean heights, each month weighing the same, and its difference from
    the station's 'neither' months (NULL without one). Only years with a storm release
    count, as the storms of other years are unknown.

    Every input is reduced to station-months before the joins.
    """
    keys = ["location", "year", "month"]
    waves = readings.filter(F.col("wave_height_m").isNotNull()).groupBy(*keys).agg(F.avg("wave_height_m").alias("_height"))
    waves = waves.join(stations.select(F.col("station_key").alias("location")), "location", "left_semi")
    waves = waves.join(storm_years, "year", "left_semi")
    storm_months = storms.select(
        "location", F.col("year").try_cast("int").alias("year"), F.col("month").try_cast("int").alias("month")
    ).distinct().withColumn("_storm", F.lit(True))
    quake_months = station_pairs.select(
        "location", F.year("time").alias("year"), F.month("time").alias("month")
    ).distinct().withColumn("_quake", F.lit(True))
    storm, quake = F.col("_storm").isNotNull(), F.col("_quake").isNotNull()
    hazard = F.when(storm & quake, "both").when(storm, "storm").when(quake, "quake").otherwise("neither")
    groups = (
        waves.join(storm_months, keys, "left").join(quake_months, keys, "left")
        .groupBy("location", hazard.alias("hazard"))
        .agg(F.count(F.lit(1)).alias("months"), F.avg("_height").alias("avg_wave_height_m"))
    )
    quiet = F.max(F.when(F.col("hazard") == "neither", F.col("avg_wave_height_m"))).over(Window.partitionBy("location"))
    return groups.withColumn("difference", F.col("avg_wave_height_m") - quiet)
