"""The station score on built inputs: the published leaderboard, tie ranks and
stations without quakes. Station names, readings and quakes are made up for the test."""

from __future__ import annotations

from swellkit.operators import scoring as S

STATIONS = "station_id long, station_key string, name string, state string, lat double, lon double, buoy_id string, region string"
PAIRS = "location string, magnitude double"


def _readings(spark, plan):
    rows = []
    for key, top, surfable_pct in plan:
        n = 10000
        surf = int(round(surfable_pct * 100)) - 1
        rows.append((key, top))
        rows += [(key, 1.5)] * surf
        rows += [(key, 1.0)] * (n - 1 - surf)
        rows += [(key, None)] * 7  # missing heights change nothing
    return spark.createDataFrame(rows, "location string, wave_height_m double")


def test_published_leaderboard(spark):
    stations = spark.createDataFrame(
        [
            (1, "pensacola_beach", "Pensacola Beach", "Florida", 30.3, -87.1, "1", "R"),
            (2, "cocoa_beach", "Cocoa Beach", "Florida", 28.3, -80.6, "2", "R"),
            (3, "waikiki", "Waikiki", "Hawaii", 21.3, -157.8, "3", "R"),
            (4, "huntington_beach", "Huntington Beach", "California", 33.7, -118.0, "4", "R"),
        ],
        STATIONS,
    )
    readings = _readings(
        spark,
        [("waikiki", 9.09, 48.87), ("huntington_beach", 6.35, 40.69), ("cocoa_beach", 9.74, 23.70),
         ("pensacola_beach", 9.36, 17.60)],
    )
    quakes = spark.createDataFrame(
        [("waikiki", 4.5)] * 253 + [("huntington_beach", 4.5)] * 830 + [("cocoa_beach", 4.5)] * 1
        + [("pensacola_beach", 4.5)] * 6,
        PAIRS,
    )
    scores = S.surf_score(S.score_components(readings, stations, quakes))
    got = {r.location_key: (r.max_wave_height_ft, r.pct_of_nazare, r.peak_score, r.seismic_score,
                            r.surf_potential_score, r.rank) for r in scores.collect()}
    assert got == {
        "waikiki": (29.82, 34.69, 93.3, 30.48, 67.41, 1),
        "huntington_beach": (20.83, 24.24, 65.2, 100.0, 64.81, 2),
        "cocoa_beach": (31.96, 37.18, 100.0, 0.12, 57.13, 3),
        "pensacola_beach": (30.71, 35.73, 96.1, 0.72, 53.47, 4),
    }


def test_averaged_tie_ranks(spark):
    df = spark.createDataFrame([(s,) for s in [9.0, 9.0, 9.0, 5.0, 5.0, 1.0]], "s double")
    assert sorted(r.rank for r in df.withColumn("rank", S.average_rank("s")).collect()) == [2, 2, 2, 4, 4, 6]


def test_station_without_quakes_scores_zero(spark):
    stations = spark.createDataFrame(
        [(1, "a", "A", "X", 0.0, 0.0, None, "R"), (2, "b", "B", "X", 0.0, 1.0, None, "R"), (3, "c", "C", "X", 0.0, 2.0, None, "R")],
        STATIONS,
    )
    readings = spark.createDataFrame(
        [("a", 2.0), ("b", 1.0), ("c", None), ("A", 5.0)], "location string, wave_height_m double"
    )
    quakes = spark.createDataFrame([("a", 4.0)], PAIRS)
    comps = {r.location_key: r for r in S.score_components(readings, stations, quakes).collect()}
    assert set(comps) == {"a", "b"}
    assert comps["b"].total_seismic_events == 0 and comps["b"].seismic_score == 0.0
    assert comps["a"].seismic_score == 100.0
