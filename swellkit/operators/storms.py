"""Storm releases as CSV files, and how waves respond to storms."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from swellkit.functions import columns as C
from swellkit.settings import DEFAULTS, Settings

EVENT_FIELDS = [
    "EVENT_ID", "STATE", "EVENT_TYPE", "BEGIN_DATE_TIME", "END_DATE_TIME",
    "DEATHS_DIRECT", "MAGNITUDE", "DAMAGE_PROPERTY", "EVENT_NARRATIVE",
]
LEAST_FIELDS = 13


def write_releases(lines: DataFrame, picked: DataFrame, path: str) -> None:
    """Store each release of ``picked`` (year, file_name) as one gzipped CSV file in a folder
    of its year, header line first."""
    chosen = lines.join(picked, "file_name")
    header = chosen.where("line_no = 0").dropDuplicates(["year"])
    ordered = chosen.where("line_no > 0").unionByName(header).repartition("year").sortWithinPartitions("year", "line_no")
    ordered.select("year", "line").write.partitionBy("year").option("compression", "gzip").option("lineSep", "\n").text(path)


def read_releases(spark: SparkSession, path: str, headers: list[tuple[int, str]]) -> DataFrame:
    """The event fields of stored releases as text. ``headers`` has each year's header line;
    years that share one are read together, by its column names. Lines with fewer than 13
    fields drop, and a quote left open ends with its line."""
    by_header: dict[str, list[int]] = {}
    for year, header in headers:
        by_header.setdefault(header, []).append(year)
    parts = []
    for header, years in by_header.items():
        names = [n.strip().strip('"').strip().upper() for n in header.split(",")]
        schema = ", ".join(f"`{n}` string" for n in [*names, "_line"])
        reader = spark.read.schema(schema).option("header", "true").option("lineSep", "\n").option("escape", '"')
        reader = reader.option("columnNameOfCorruptRecord", "_line").option("columnPruning", "false")
        rows = reader.csv([f"{path}/year={y}" for y in years])
        # The reader keeps the text of lines whose number of fields isn't the header's.
        unquoted = F.regexp_replace("_line", '"(?:[^"]|"")*+(?:"|$)', "")
        whole = F.col("_line").isNull() | (F.regexp_count(unquoted, F.lit(",")) >= LEAST_FIELDS - 1)
        fields = [(F.col(f) if f in names else F.lit(None).cast("string")).alias(f) for f in EVENT_FIELDS]
        parts.append(rows.where(whole).select(*fields))
    if not parts:
        return spark.createDataFrame([], ", ".join(f"{f} string" for f in EVENT_FIELDS))
    return reduce(DataFrame.unionByName, parts)


def _number(text: Column) -> Column:
    return F.when(C.is_plain_number(text), text.try_cast("double"))


def storm_events(rows: DataFrame) -> DataFrame:
    """Typed storm events. Damage is in dollars; empty and unreadable values are NULL."""
    def text(name: str) -> Column:
        return F.nullif(F.trim(name), F.lit(""))

    def time(name: str) -> Column:
        return F.try_to_timestamp(text(name), F.lit("dd-MMM-yy HH:mm:ss"))

    damage, unit = text("DAMAGE_PROPERTY"), F.upper(F.right(text("DAMAGE_PROPERTY"), F.lit(1)))
    factor = F.when(unit == "K", 1e3).when(unit == "M", 1e6).when(unit == "B", 1e9).otherwise(1.0)
    return rows.select(
        text("EVENT_ID").try_cast("bigint").alias("event_id"),
        text("STATE").alias("state"),
        text("EVENT_TYPE").alias("event_type"),
        time("BEGIN_DATE_TIME").alias("begin_time"),
        time("END_DATE_TIME").alias("end_time"),
        text("DEATHS_DIRECT").try_cast("int").alias("deaths_direct"),
        _number(text("MAGNITUDE")).alias("magnitude"),
        (_number(F.regexp_replace(damage, "[KMBkmb]$", "")) * factor).alias("damage_property"),
        F.nullif("EVENT_NARRATIVE", F.lit("")).alias("narrative"),
    )


def merge_spans(spans: DataFrame, *by: str) -> DataFrame:
    """Stretches of time from ``begins`` to ``ends``, those that overlap joined into one. Rows
    that differ in ``by`` stay apart."""
    by_begin = Window.partitionBy(*by).orderBy("begins", "ends")
    earlier = F.max("ends").over(by_begin.rowsBetween(Window.unboundedPreceding, -1))
    fresh = spans.select(*by, "begins", "ends").distinct().withColumn("_new", F.when(F.col("begins") <= earlier, 0).otherwise(1))
    parts = fresh.withColumn("_part", F.sum("_new").over(by_begin)).groupBy(*by, "_part")
    return parts.agg(F.min("begins").alias("begins"), F.max("ends").alias("ends")).drop("_part")


def storm_periods(events: DataFrame, stations: DataFrame, hours_after: int) -> DataFrame:
    """The stretches of time that storms of each type cover at each station of their state,
    up to ``hours_after`` past their end. Overlapping stretches are merged, so a moment lies
    in one at most."""
    places = stations.select(F.col("station_key").alias("location"), F.upper("state").alias("_state"))
    end = F.greatest("begin_time", F.coalesce("end_time", "begin_time")) + F.make_dt_interval(hours=F.lit(hours_after))
    spans = events.where("event_type is not null and begin_time is not null")
    spans = spans.select(F.upper("state").alias("_state"), "event_type", F.col("begin_time").alias("begins"), end.alias("ends"))
    return merge_spans(spans, "_state", "event_type").join(places, "_state").drop("_state")


def usable_readings(readings: DataFrame, stations: DataFrame, years: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """(location, time, wave_height_m) of the readings of ``years`` at known stations that have
    a plausible height and a real date and time."""
    time = F.try_make_timestamp(*[F.col(c) for c in ("year", "month", "day", "hour", "minute")], F.lit(0))
    usable = readings.where(F.col("wave_height_m") < settings.max_height_m).join(years, "year", "left_semi")
    usable = usable.join(stations.select(F.col("station_key").alias("location")), "location", "left_semi")
    return usable.select("location", time.alias("time"), "wave_height_m").where("time is not null")


def storm_wave_response(
    readings: DataFrame, events: DataFrame, stations: DataFrame, years: DataFrame, hours_after: int = 72,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Per station and storm type, the mean wave height during and up to ``hours_after``
    hours past such storms, and that of the station's other readings of ``years``.

    Readings are summed per station and minute first and meet the storm stretches of their
    station and day only.
    """
    minutes = usable_readings(readings, stations, years, settings).groupBy("location", "time")
    minutes = minutes.agg(F.count(F.lit(1)).alias("n"), F.sum("wave_height_m").alias("total")).withColumn("date", F.to_date("time"))
    dates = F.explode(F.sequence(F.to_date("begins"), F.to_date("ends"))).alias("date")
    periods = storm_periods(events, stations, hours_after).select("location", "event_type", "begins", "ends", dates)
    covered = minutes.join(periods, ["location", "date"]).where("time between begins and ends")
    covered = covered.groupBy("location", "event_type").agg(F.sum("n").alias("readings"), F.sum("total").alias("_sum"))
    whole = minutes.groupBy("location").agg(F.sum("n").alias("_all"), F.sum("total").alias("_all_sum"))
    inside = F.col("_sum") / F.col("readings")
    rest = F.col("_all") - F.col("readings")
    outside = F.when(rest > 0, (F.col("_all_sum") - F.col("_sum")) / rest)
    return covered.join(whole, "location").select(
        "location", "event_type", "readings", inside.alias("avg_wave_height_m"),
        outside.alias("other_avg_wave_height_m"), (inside - outside).alias("difference"),
    )
