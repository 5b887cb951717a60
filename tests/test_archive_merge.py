"""Archive files that land again are merged into one current reading per station and time."""

from __future__ import annotations

import pytest
from oracle import assert_same_rows

from swellkit.operators.archive import merge_archive
from swellkit.plans import ingest
from swellkit.plans.ingest_sql import BUOY_ARCHIVE_MERGE

HEADER = "#YY MM DD hh mm WDIR WSPD GST WVHT DPD"


def archive(spark, batches: dict):
    """Lines of made-up archive files, one per batch, from (hour, height) readings."""
    rows = []
    for batch, readings in batches.items():
        folder = f"landing/batch={batch}/" if batch else "landing/"
        lines = [HEADER, "#yr", *[f"2015 06 01 {hour:02} 00 180 5.0 6.0 {height} 9.0" for hour, height in readings]]
        rows += [(f"{folder}b1h2015.txt.gz", i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


BATCHES = {
    "000002": [(1, "2.0"), (2, "MM"), (3, "3.0")],
    "000001": [(1, "1.0"), (2, "1.5"), (4, "4.0"), (4, "4.5")],
    "": [(1, "9.0"), (5, "5.0")],
}
WANT = {1: (2.0, "000002", 3), 2: (None, "000002", 2), 3: (3.0, "000002", 1), 4: (4.5, "000001", 2), 5: (5.0, None, 1)}


@pytest.fixture(scope="module")
def station(spark):
    return spark.createDataFrame([("b1", "north_beach")], "buoy_id string, station_key string")


def current(found) -> dict:
    return {r.hour: (r.wave_height_m, r.batch, r.versions) for r in found.collect()}


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_stored_archive_matches_sql(spark, folder, request):
    base = request.getfixturevalue(folder)
    assert_same_rows(ingest.buoy_archive_merge(spark, base), base, BUOY_ARCHIVE_MERGE)
    assert_same_rows(ingest.buoy_archive_merge(spark, base), base, BUOY_ARCHIVE_MERGE)
