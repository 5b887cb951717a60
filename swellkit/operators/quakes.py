"""Earthquake catalogue operators: flattening, current revisions, the magnitude and
time filter, and the distance join to stations."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from swellkit.functions import columns as C
from swellkit.settings import DEFAULTS, Settings
from swellkit.sources.tables import bounded_broadcast

QUAKE_COLUMNS = ["quake_id", "magnitude", "place", "time", "depth_km", "longitude", "latitude", "event_type"]


def flatten_quakes(events: DataFrame) -> DataFrame:
    """One typed row per catalogue row with a time: coordinates by position (NULL
    when the geometry is missing or short), epoch milliseconds as UTC timestamps
    truncated to the second. Revisions and repeats stay."""
    coords = F.col("geometry.coordinates")
    return events.filter(F.col("properties.time").isNotNull()).select(
        F.col("id").alias("quake_id"),
        F.col("properties.mag").alias("magnitude"),
        F.col("properties.place").alias("place"),
        F.date_trunc("second", F.timestamp_millis(F.col("properties.time"))).alias("time"),
        F.get(coords, 2).alias("depth_km"),
        F.get(coords, 0).alias("longitude"),
        F.get(coords, 1).alias("latitude"),
        F.col("properties.type").alias("event_type"),
        F.lit("USGS").alias("source"),
    )


def latest_revisions(events: DataFrame) -> DataFrame:
    """The current version of each quake id: the row with the greatest ``updated``.

    ``row_number() == 1`` over the id lets Spark insert a partial group limit before
    the shuffle, so each task ships at most one row per id.
    """
    w = Window.partitionBy("id").orderBy(F.col("properties.updated").desc_nulls_last())
    return events.withColumn("_rev", F.row_number().over(w)).filter(F.col("_rev") == 1).drop("_rev")


def current_quakes(
    events: DataFrame,
    min_magnitude: float | None = None,
    start=None,
    end=None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Current revisions with a time inside ``[start, end]`` (open when None) and a
    magnitude of at least ``min_magnitude``; all event types count."""
    m = settings.quake_min_magnitude if min_magnitude is None else min_magnitude
    # The revision is picked first: a later revision's magnitude or time decides.
    flat = flatten_quakes(latest_revisions(events))
    cond = F.col("magnitude").isNotNull() & (F.col("magnitude") >= F.lit(m))
    if start is not None:
        cond = cond & (F.col("time") >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (F.col("time") <= F.lit(end).cast("timestamp"))
    return flat.filter(cond).select(*QUAKE_COLUMNS, "source")


def _cell_size(radius_km: float, earth_radius_km: float) -> float:
    angle = min(radius_km / earth_radius_km, math.pi)
    chord = 2.0 * math.sin(angle / 2.0)
    return chord * 1.001 + 1e-9


def quakes_within_radius(
    quakes: DataFrame,
    stations: DataFrame,
    radius_km: float | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Every (station, quake) pair within ``radius_km`` great-circle distance.

    A distance join without a cross product: points go to cubes of a grid over their
    unit vectors whose side is the chord of the radius, each station is copied to
    the 27 cubes around its own, and an equi-join on the cube finds candidates that
    the exact haversine distance then confirms. The grid needs no special case at
    the 180th meridian or the poles.
    """
    r = settings.quake_radius_km if radius_km is None else radius_km
    side = _cell_size(r, settings.earth_radius_km)

    def cells(lat, lon):
        x, y, z = C.unit_vector(lat, lon)
        return [F.floor(v / F.lit(side)).cast("long") for v in (x, y, z)]

    sx, sy, sz = cells("lat", "lon")
    offsets = F.array(
        *[
            F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
            for dx in (-1, 0, 1)
            for dy in (-1, 0, 1)
            for dz in (-1, 0, 1)
        ]
    )
    station_cells = (
        stations.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .select(
            F.col("station_key").alias("location"),
            F.col("lat").alias("s_lat"),
            F.col("lon").alias("s_lon"),
            sx.alias("_sx"),
            sy.alias("_sy"),
            sz.alias("_sz"),
        )
        .withColumn("_o", F.explode(offsets))
        .select(
            "location",
            "s_lat",
            "s_lon",
            (F.col("_sx") + F.col("_o.dx")).alias("cx"),
            (F.col("_sy") + F.col("_o.dy")).alias("cy"),
            (F.col("_sz") + F.col("_o.dz")).alias("cz"),
        )
    )
    station_cells = bounded_broadcast(station_cells, settings=settings)
    qx, qy, qz = cells("latitude", "longitude")
    located = quakes.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).withColumns(
        {"cx": qx, "cy": qy, "cz": qz}
    )
    pairs = located.join(station_cells, ["cx", "cy", "cz"], "inner").withColumn(
        "distance_km", C.haversine_km("s_lat", "s_lon", "latitude", "longitude", settings.earth_radius_km)
    )
    return pairs.filter(F.col("distance_km") <= F.lit(r)).drop("cx", "cy", "cz", "s_lat", "s_lon")


def station_quakes(events: DataFrame, stations: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Current strong quakes paired with every station within the radius: the clean
    per-location seismic table the scores read."""
    pairs = quakes_within_radius(current_quakes(events, settings=settings), stations, settings=settings)
    return pairs.select("location", *QUAKE_COLUMNS, "source", "distance_km")
