"""Daily wave conditions per station, kept current from the live stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swellkit.functions import columns as C
from swellkit.session import cut_lineage, prepare, resumable_dir
from swellkit.settings import DEFAULTS, Settings
from swellkit.sources.tables import bounded_broadcast, stations, table_path
from swellkit.sources.versions import VersionedTables
from swellkit.streaming.decode import ENVELOPE_SCHEMA
from swellkit.streaming.jobs import stream_table

_DELIVERY = "struct<arrival_ts:timestamp,location:string,day:date,height:double>"
DELIVERIES, HEIGHTS, DAYS = "deliveries", "heights", "days"
SCHEMAS = {
    DELIVERIES: f"seq_no bigint, first {_DELIVERY}",
    HEIGHTS: "location string, day date, height double, n bigint",
    DAYS: "location string, day date, readings bigint, surfable_readings bigint, avg_wave_height_m double, max_wave_height_m double",
}
#: Sequence numbers in a stored partition. A batch rewrites the ranges it has numbers of.
SEQUENCE_RANGE = 10_000_000


def deliveries(envelopes: DataFrame, station_keys: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Each envelope's ``seq_no`` and ``first``: when it arrived, and the station, send day and
    height that count for it (all NULL if none do)."""
    read = envelopes.withColumn("_e", F.from_json("data", ENVELOPE_SCHEMA)).select(
        "seq_no", "arrival_ts", F.col("_e.location").alias("station_key"),
        F.to_date(F.try_to_timestamp("_e.timestamp")).alias("day"), F.col("_e.reading.wave_height_m").alias("height"),
    )
    known = read.join(bounded_broadcast(station_keys.select("station_key", F.lit(True).alias("known")), settings=settings), "station_key", "left")
    counts = F.col("known") & F.col("day").isNotNull() & (F.col("height") != 0) & (F.col("height") < settings.max_height_m)
    values = [F.when(counts, F.col(c)) for c in ("station_key", "day", "height")]
    return known.select("seq_no", F.struct("arrival_ts", *values).cast(_DELIVERY).alias("first"))


def daily_conditions(heights: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Readings, surfable readings, mean and largest height per station and day, from the
    number of readings of each height."""
    surfable = F.when(C.is_surfable(F.col("height"), settings), F.col("n")).otherwise(0)
    return heights.groupBy("location", "day").agg(
        F.sum("n").alias("readings"), F.sum(surfable).alias("surfable_readings"),
        (F.sum(F.col("n") * F.col("height")) / F.sum("n")).alias("avg_wave_height_m"), F.max("height").alias("max_wave_height_m"),
    )


def apply_envelopes(tables: VersionedTables, envelopes: DataFrame, station_keys: DataFrame, batch: int, settings: Settings = DEFAULTS) -> None:
    """Bring the stored days up to date with a batch of envelopes; a batch applied before is skipped.

    Each sequence number counts with its earliest delivery. If an earlier one comes in later, the
    reading counted so far is taken back. Days are kept as numbers of readings by height: these
    can be added and taken back in any order, and still give the exact mean and maximum.
    """
    if tables.notes.get("batch", -1) >= batch:
        return
    of_sequence = F.floor(F.col("seq_no") / SEQUENCE_RANGE).alias("part")
    fresh = deliveries(envelopes, station_keys, settings).groupBy("seq_no").agg(F.min("first").alias("first"))
    fresh = cut_lineage(fresh.select("*", F.lit(None).cast(_DELIVERY).alias("old")))
    ranges = [str(r[0]) for r in fresh.select(of_sequence).distinct().collect()]
    stored = tables.read(DELIVERIES, SCHEMAS[DELIVERIES], ranges).select("*", F.col("first").alias("old"))
    merged = cut_lineage(fresh.unionByName(stored).groupBy("seq_no").agg(F.min("first").alias("first"), F.max("old").alias("old")))
    tables.stage(DELIVERIES, merged.select("seq_no", "first", of_sequence), "part")

    changes = merged.where(~F.col("first").eqNullSafe(F.col("old"))).select(
        F.inline(F.array(F.struct(F.col("first").alias("d"), F.lit(1).alias("n")), F.struct(F.col("old").alias("d"), F.lit(-1).alias("n"))))
    )
    month = F.date_format("day", "yyyy-MM").alias("part")
    changes = changes.where("d.location IS NOT NULL").select("d.location", "d.day", "d.height", F.col("n").cast("long").alias("n"))
    changes = cut_lineage(changes.groupBy("location", "day", "height").agg(F.sum("n").alias("n")))
    months = [r[0] for r in changes.select(month).distinct().collect()]
    heights = changes.unionByName(tables.read(HEIGHTS, SCHEMAS[HEIGHTS], months)).groupBy("location", "day", "height").agg(F.sum("n").alias("n"))
    heights = cut_lineage(heights.where("n <> 0"))
    tables.stage(HEIGHTS, heights.select("*", month), "part", months)
    tables.stage(DAYS, daily_conditions(heights, settings).select("*", month), "part", months)
    tables.commit(batch=batch)


def live_daily_waves(spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Daily wave conditions of every station, brought up to date with the envelopes that landed
    since the last run. The stored days name the last batch they hold, so a stopped run
    resumes without losing a reading or counting one twice."""
    prepare(spark)
    out = resumable_dir(spark, "live_daily_waves", table_path(base_dir, "live_envelopes"))
    keys = stations(spark, base_dir).select("station_key").distinct()

    def update(batch: DataFrame, number: int) -> None:
        apply_envelopes(VersionedTables(batch.sparkSession, f"{out}/tables"), batch, keys, number, settings)

    stream = stream_table(spark, base_dir, "live_envelopes").select("seq_no", "arrival_ts", "data")
    query = stream.writeStream.foreachBatch(update).option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    return VersionedTables(spark, f"{out}/tables").read(DAYS, SCHEMAS[DAYS])
