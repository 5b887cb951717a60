"""Spells of surfable waves and what caused them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from swellkit.functions import columns as C
from swellkit.operators.storms import merge_spans, storm_periods
from swellkit.session import cut_lineage
from swellkit.settings import DEFAULTS, Settings

#: Causes that events bring, the first that applies counting: key and storm type.
EVENT_CAUSES = [("hurricane", "hurricane"), ("tropical_storm", "tropical storm"), ("seismic", None)]


def cause_periods(events: DataFrame, quakes: DataFrame, stations: DataFrame, hours_after: int) -> DataFrame:
    """When each kind of event can have raised the waves of a station: from a storm's begin to
    ``hours_after`` past its end, and as long after a nearby earthquake. ``cause`` is the
    position in ``EVENT_CAUSES``. Periods of the same cause don't overlap."""
    names = F.array(*[F.lit(storm) for _, storm in EVENT_CAUSES])
    typed = events.withColumn("event_type", F.lower("event_type")).where(F.array_contains(names, F.col("event_type")))
    storms = storm_periods(typed, stations, hours_after).withColumn("cause", F.array_position(names, F.col("event_type")))
    after = (F.col("time") + F.make_dt_interval(hours=F.lit(hours_after))).alias("ends")
    shaken = merge_spans(quakes.select("location", F.col("time").alias("begins"), after), "location")
    return storms.drop("event_type").unionByName(shaken.withColumn("cause", F.lit(len(EVENT_CAUSES)).cast("long")))


def wave_spells(
    readings: DataFrame, causes: DataFrame, stations: DataFrame, max_gap_hours: int = 24, settings: Settings = DEFAULTS
) -> DataFrame:
    """The longest runs of a station's successive readings (location, time, wave_height_m) that
    are all surfable and at most ``max_gap_hours`` apart, with their first applicable cause: an
    event that covers one of the readings, else the station's primary cause.

    Of readings at the same time the highest counts. Runs are found month by month and joined
    where they go on, so no task sorts the whole history of a busy station.
    """
    minutes = readings.groupBy("location", "time").agg(F.max("wave_height_m").alias("height"))
    minutes = cut_lineage(minutes.select("*", F.date_trunc("month", "time").alias("month"), C.is_surfable("height", settings).alias("surf")))
    state = F.struct("time", "surf")
    ends = minutes.groupBy("location", "month").agg(F.max(state).alias("_end"))
    before = ends.select("location", "month", F.lag("_end").over(Window.partitionBy("location").orderBy("month")).alias("_before"))
    in_month = Window.partitionBy("location", "month").orderBy("time")
    linked = minutes.join(before, ["location", "month"]).withColumn("_last", F.coalesce(F.lag(state).over(in_month), "_before"))
    goes_on = F.col("_last.surf") & (F.col("time") <= F.col("_last.time") + F.make_dt_interval(hours=F.lit(max_gap_hours)))
    begins = F.when(F.col("surf") & ~F.coalesce(goes_on, F.lit(False)), F.col("time"))
    # Readings that continue a spell of an earlier month have no start yet.
    surfable = linked.withColumn("start_time", F.max(begins).over(in_month)).where("surf").withColumn("date", F.to_date("time"))

    days = causes.withColumn("date", F.explode(F.sequence(F.to_date("begins"), F.to_date("ends"))))
    days = days.groupBy("location", "date").agg(F.collect_list(F.struct("cause", "begins", "ends")).alias("_causes"))
    covering = F.filter("_causes", lambda c: F.col("time").between(c["begins"], c["ends"]))
    caused = surfable.join(days, ["location", "date"], "left").withColumn("cause", F.array_min(F.transform(covering, lambda c: c["cause"])))

    parts = caused.groupBy("location", "month", "start_time").agg(
        F.max("time").alias("end_time"), F.count(F.lit(1)).alias("readings"), F.max("height").alias("top"),
        F.sum("height").alias("total"), F.min("cause").alias("cause"),
    )
    in_order = Window.partitionBy("location").orderBy("month", F.col("start_time").asc_nulls_first())
    spells = parts.withColumn("start_time", F.max("start_time").over(in_order)).groupBy("location", "start_time").agg(
        F.max("end_time").alias("end_time"), F.sum("readings").alias("readings"), F.max("top").alias("max_wave_height_m"),
        (F.sum("total") / F.sum("readings")).alias("avg_wave_height_m"), F.min("cause").alias("cause"),
    )
    usual = stations.select(F.col("station_key").alias("location"), "primary_cause")
    keys = F.array(*[F.lit(key) for key, _ in EVENT_CAUSES])
    named = spells.join(usual, "location").withColumn("cause_key", F.coalesce(F.get(keys, F.col("cause").cast("int") - 1), "primary_cause"))
    return named.drop("cause", "primary_cause")
