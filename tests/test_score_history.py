"""The leaderboard of every landed batch, kept up to date as archive files arrive."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from swellkit.operators import cleaning as CL
from swellkit.operators import scoring as S
from swellkit.operators.history import update_score_history
from swellkit.plans import ingest
from swellkit.plans.batch import station_quake_pairs
from swellkit.sources.tables import read_table

HEADER = ["#YY MM DD hh mm WDIR WSPD GST WVHT DPD", "#yr"]
# Made-up files: batch (None: outside any), buoy, heights. Buoy x belongs to no station.
FILES = {
    "a": ("000001", "b1", ["1.0", "2.0"]), "b": ("000002", "b2", ["5.0", "MM", "5.0"]), "c": ("000003", "x", ["9.0"]),
    "d": ("000004", "b1", ["6.0"]), "e": (None, "b3", ["0.5"]),
}
WANT = {
    (None, "k3"): (1, 1, None),
    ("000001", "k1"): (2, 1, None), ("000001", "k3"): (1, 2, 1),
    ("000002", "k1"): (2, 2, 1), ("000002", "k2"): (2, 1, None), ("000002", "k3"): (1, 3, 2),
    ("000003", "k1"): (2, 2, 2), ("000003", "k2"): (2, 1, 1), ("000003", "k3"): (1, 3, 3),
    ("000004", "k1"): (3, 2, 2), ("000004", "k2"): (2, 1, 1), ("000004", "k3"): (1, 3, 3),
}


def landed(spark, chosen: str):
    rows = []
    for f in chosen:
        batch, buoy, heights = FILES[f]
        name = f"landing/batch={batch}/{buoy}h2015.txt.gz" if batch else f"landing/{buoy}h2015.txt.gz"
        lines = [*HEADER, *[f"2015 06 01 {i:02} 00 180 5.0 6.0 {h} 9.0" for i, h in enumerate(heights)]]
        rows += [(name, i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


@pytest.fixture(scope="module")
def sites(spark):
    columns = "station_id bigint, station_key string, name string, state string, region string, lat double, lon double, buoy_id string"
    return spark.createDataFrame([(i, f"k{i}", f"Beach {i}", "S", "R", 0.0, 0.0, f"b{i}") for i in (1, 2, 3)], columns)


@pytest.fixture(scope="module")
def no_quakes(spark):
    return spark.createDataFrame([], "location string, magnitude double")


def board_rows(found) -> dict:
    return {(r.batch, r.location_key): (r.readings, r.rank, r.previous_rank) for r in found.collect()}


@pytest.mark.parametrize("folder", ["sf_tiny", "odd_dir"])
def test_every_board_equals_a_full_run(spark, folder, request):
    base = request.getfixturevalue(folder)
    history = ingest.surf_score_history(spark, base).collect()
    lines, sites = read_table(spark, base, "buoy_lines"), read_table(spark, base, "stations")
    pairs = station_quake_pairs(spark, base).cache()
    batch = F.regexp_extract("file_name", "batch=([^/]*)", 1)
    batches = sorted(r[0] for r in lines.select(batch).distinct().collect())
    assert sorted({r.batch for r in history}) == batches
    previous: dict = {}
    for name in batches:
        readings = CL.clean_buoy_archive(lines.where(batch <= name), sites)
        full = S.surf_score(S.score_components(readings, sites, pairs)).collect()
        want = {r.location_key: (r.pct_of_nazare, r.surfable_pct, r.surf_potential_score, r["rank"], previous.get(r.location_key)) for r in full}
        got = {r.location_key: (r.pct_of_nazare, r.surfable_pct, r.surf_potential_score, r["rank"], r.previous_rank) for r in history if r.batch == name}
        assert got == want
        previous = {r.location_key: r["rank"] for r in full}
