"""Spells of surfable waves against a plain loop over the readings."""

from __future__ import annotations

import datetime as dt

import pytest

from swellkit.operators import cleaning as CL
from swellkit.operators import storms as ST
from swellkit.operators.spells import cause_periods, wave_spells
from swellkit.plans import storms as jobs
from swellkit.plans.batch import seismic_ingest
from swellkit.sources.tables import read_table, readings, stations

HOUR = dt.timedelta(hours=1)


def spells_by_loop(rows, events, quakes, sites):
    """Spells of (location, time, height) rows, by going through them in order."""
    highest: dict = {}
    for place, time, height in rows:
        highest[place, time] = max(height, highest.get((place, time), height))
    found, last = [], None
    for (place, time), height in sorted(highest.items()):
        if height >= 1.5:
            if last and last[0] == place and last[2] and time - last[1] <= 24 * HOUR:
                found[-1][1].append((time, height))
            else:
                found.append((place, [(time, height)]))
        last = (place, time, height >= 1.5)
    out = {}
    for place, run in found:
        state, usual = sites[place]
        cause = usual
        storms = [(t, b, max(b, e or b) + 72 * HOUR) for s, t, b, e in events if s.upper() == state.upper()]
        shaken = [("seismic", t, t + 72 * HOUR) for p, t in quakes if p == place]
        for key in ("seismic", "tropical storm", "hurricane"):
            if any(k.lower() == key and b <= t <= e for k, b, e in storms + shaken for t, _ in run):
                cause = key.replace(" ", "_")
        heights = [h for _, h in run]
        out[place, run[0][0]] = (run[-1][0], len(run), max(heights), pytest.approx(sum(heights) / len(run)), cause)
    return out


def as_dict(found) -> dict:
    return {(r.location, r.start_time): (r.end_time, r.readings, r.max_wave_height_m, r.avg_wave_height_m, r.cause_key) for r in found.collect()}


@pytest.mark.parametrize("folder", ["sf_tiny", "odd_dir"])
def test_stored_readings(spark, folder, request):
    base = request.getfixturevalue(folder)
    years = CL.pick_yearly_files(read_table(spark, base, "storm_lines")).select("year")
    rows = [tuple(r) for r in ST.usable_readings(readings(spark, base), stations(spark, base), years).collect()]
    events = jobs.storm_release_load(spark, base).where("event_type IS NOT NULL AND begin_time IS NOT NULL AND state IS NOT NULL")
    events = [tuple(r) for r in events.select("state", "event_type", "begin_time", "end_time").collect()]
    quakes = [tuple(r) for r in seismic_ingest(spark, base).select("location", "time").collect()]
    sites = {r.station_key: (r.state or "", r.primary_cause) for r in stations(spark, base).collect()}
    got = as_dict(jobs.wave_spell_causes(spark, base))
    assert got == spells_by_loop(rows, events, quakes, sites) and got


def test_spells_across_months_and_gaps(spark):
    """Made-up readings: a spell over three months, a gap of exactly a day and one beyond it."""
    start = dt.datetime(2020, 1, 30)
    rows = [("a", start + 20 * i * HOUR, 2.0 + i % 3) for i in range(50)]
    end = rows[-1][1]
    rows += [("a", end + 24 * HOUR, 1.5), ("a", end + 49 * HOUR, 9.0), ("a", end + 50 * HOUR, 1.0), ("a", end + 50 * HOUR, 3.0)]
    rows += [("a", end + 51 * HOUR, 1.4), ("a", end + 52 * HOUR, 2.0), ("b", start, 1.0)]
    events = [("S", "HURRICANE", start - 90 * HOUR, start - 72 * HOUR), ("s", "Tropical Storm", end + 49 * HOUR, None), ("S", "Hail", start, end)]
    quakes = [("a", end - 24 * HOUR), ("a", end + 60 * HOUR)]
    sites = spark.createDataFrame([("a", "S", "usual"), ("b", "T", None)], "station_key string, state string, primary_cause string")
    causes = cause_periods(
        spark.createDataFrame(events, "state string, event_type string, begin_time timestamp, end_time timestamp"),
        spark.createDataFrame(quakes, "location string, time timestamp"), sites, 72)
    got = as_dict(wave_spells(spark.createDataFrame(rows, "location string, time timestamp, wave_height_m double"), causes, sites))
    assert got == spells_by_loop(rows, events, quakes, {"a": ("S", "usual"), "b": ("T", None)})
    assert [(n, cause) for _, n, _, _, cause in (got[k] for k in sorted(got))] == [(51, "hurricane"), (2, "tropical_storm"), (1, "tropical_storm")]
