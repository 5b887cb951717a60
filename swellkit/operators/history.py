"""The station leaderboard after each landed batch of archive files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from swellkit.operators import cleaning as CL
from swellkit.operators import scoring as S
from swellkit.session import cut_lineage
from swellkit.settings import DEFAULTS, Settings
from swellkit.sources.tables import bounded_broadcast
from swellkit.sources.versions import VersionedTables

FILES, TOTALS, BOARDS = "files", "totals", "boards"
FILE_SCHEMA = "file_name string, batch string, used boolean"
TOTAL_SCHEMA = (
    "batch string, location string, max_wave_height_m double, total_readings bigint, "
    "surfable_readings bigint, height_sum double"
)
BOARD_SCHEMA = (
    "batch string, location_key string, readings bigint, pct_of_nazare double, surfable_pct double, "
    "surf_potential_score double, rank int, previous_rank int"
)


def totals_by_board(totals: DataFrame, batches: DataFrame) -> DataFrame:
    """Wave totals per board and location: those of the board's batch and all lower ones, for
    every location that has any. ``board`` numbers the ``batches`` from 1, no batch being lowest.

    A location's running total holds from the batch that changed it until the next such batch,
    so each is repeated for just those boards.
    """
    numbered = batches.select("batch", F.row_number().over(Window.orderBy(F.col("batch").asc_nulls_first())).alias("board"))
    numbered = numbered.withColumn("_last", F.max("board").over(Window.partitionBy()))
    sums = ["total_readings", "surfable_readings", "height_sum"]
    merged = totals.groupBy("batch", "location").agg(F.max("max_wave_height_m").alias("max_wave_height_m"), *[F.sum(c).alias(c) for c in sums])
    found = merged.alias("t").join(numbered.alias("b"), F.col("t.batch").eqNullSafe(F.col("b.batch"))).drop("batch")
    in_order = Window.partitionBy("location").orderBy("board")
    running = found.select(
        "location", "board",
        F.max("max_wave_height_m").over(in_order).alias("max_wave_height_m"),
        *[F.sum(c).over(in_order).alias(c) for c in sums],
        F.coalesce(F.lead("board").over(in_order) - 1, "_last").alias("_until"),
    )
    spread = running.withColumn("board", F.explode(F.sequence("board", "_until"))).drop("_until")
    return spread.join(numbered.drop("_last"), "board")


def score_boards(totals: DataFrame, batches: DataFrame, stations: DataFrame, quake_pairs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The leaderboard of every batch, with each station's rank on the board before."""
    by = ("board", "batch")
    waves = cut_lineage(S.wave_stats(totals_by_board(totals, batches), stations, *by, settings=settings))
    scores = S.surf_score(S.with_seismic(waves, quake_pairs, *by), settings, by)
    readings = waves.select("board", "location_key", F.col("total_readings").alias("readings"))
    # A station that is on a board is on all later ones.
    before = F.lag("rank").over(Window.partitionBy("location_key").orderBy("board"))
    ranked = scores.join(readings, ["board", "location_key"]).withColumn("previous_rank", before)
    return ranked.select("batch", "location_key", "readings", "pct_of_nazare", "surfable_pct", "surf_potential_score", "rank", "previous_rank")


def update_score_history(
    tables: VersionedTables, lines: DataFrame, stations: DataFrame, quake_pairs: DataFrame, catalogue: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Add the archive files in ``lines`` that were not added before, and return the leaderboard
    of every batch.

    Only new files are parsed. Their wave totals are stored per batch and station, and boards are
    made from the stored totals, so a late batch also corrects the boards above it. Batches may
    be added one by one, in any order, or at once, with the same boards. ``catalogue`` names the
    state of the quakes and stations: while it stays the same and no file is new, the stored
    boards stand.
    """
    seen = tables.read(FILES, FILE_SCHEMA)
    names = CL.buoy_file_parts(lines.select("file_name").distinct()).select("file_name", "batch")
    chosen = CL.select_buoy_files(names, stations, settings.buoy_first_year, settings.buoy_last_year, settings)
    used = chosen.select("file_name", F.lit(True).alias("used")).distinct()
    files = names.join(used, "file_name", "left").withColumn("used", F.coalesce("used", F.lit(False)))
    fresh = cut_lineage(files.join(seen, ["file_name", "used"], "left_anti").withColumn("version", F.lit(tables.version + 1)))
    landed = bool(tables.stage(FILES, fresh, "version"))
    if landed:
        new_lines = lines.join(bounded_broadcast(fresh.where("used").select("file_name"), settings=settings), "file_name", "left_semi")
        selected = CL.select_buoy_files(new_lines, stations, settings.buoy_first_year, settings.buoy_last_year, settings)
        totals = S.wave_totals(CL.parse_buoy_lines(selected, settings, keep=("batch",)), "batch", settings=settings)
        added = cut_lineage(totals)
        tables.stage(TOTALS, added.withColumn("version", F.lit(tables.version + 1)), "version")
    if landed or tables.notes.get("catalogue") != catalogue:
        batches, totals = seen.select("batch"), tables.read(TOTALS, TOTAL_SCHEMA)
        if landed:
            batches, totals = batches.unionByName(fresh.select("batch")), totals.unionByName(added)
        tables.replace(BOARDS, score_boards(totals, batches.distinct(), stations, quake_pairs, settings))
        tables.commit(catalogue=catalogue)
    return tables.read(BOARDS, BOARD_SCHEMA)
