"""Storm releases as CSV files, waves after storms, and keys of the star schema."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from swellkit.operators import storms
from swellkit.plans import storms as jobs

# Lines made up for the test: two releases whose columns differ in order.
HEAD = "YEAR,MONTH,DAY,STATE,EVENT_ID,ZONE,OFFICE,EVENT_TYPE,BEGIN_DATE_TIME,END_DATE_TIME,DEATHS_DIRECT,MAGNITUDE,DAMAGE_PROPERTY,EVENT_NARRATIVE"
OTHER = "EVENT_NARRATIVE,EVENT_ID,YEAR,MONTH,DAY,STATE,ZONE,OFFICE,EVENT_TYPE,BEGIN_DATE_TIME,END_DATE_TIME,DEATHS_DIRECT,MAGNITUDE"
LINES = [
    (2011, 0, HEAD),
    (2011, 1, '2011,1,5, OHIO ,7,,,"Flood, ""flash""",05-JAN-12 13:45:00,,2,1.5,10.5K," high, wet "'),
    (2011, 2, '2011,1,5,OHIO,8,,,"Flood,05-JAN-12 13:45:00,,2,1.5,1M,open quote'),
    (2011, 3, "2011,1,5,OHIO,9,,,Hail,32-JAN-12 13:45:00,05-FEB-99 00:00:01,x,,2B,"),
    (2011, 4, "2011,1,5,OHIO,10,,,Hail,,,,"),
    (2011, 5, "2011,1,5,OHIO,11,,,Hail,,,,,"),
    (2012, 1, "text,12,2012,1,5,IOWA,,,Hail,05-JAN-12 13:45:00,,,3"),
    (2012, 0, OTHER),
]


def test_releases_are_read_by_their_headers(spark, tmp_path):
    lines = spark.createDataFrame([(str(y), n, t) for y, n, t in LINES], "file_name string, line_no int, line string")
    picked = spark.createDataFrame([(2011, "2011"), (2012, "2012")], "year int, file_name string")
    storms.write_releases(lines, picked, str(tmp_path / "csv"))
    assert len(list((tmp_path / "csv").rglob("*.csv.gz")) + list((tmp_path / "csv").rglob("*.txt.gz"))) == 2
    rows = storms.storm_events(storms.read_releases(spark, str(tmp_path / "csv"), [(2011, HEAD), (2012, OTHER)]))
    start = datetime(2012, 1, 5, 13, 45)
    assert sorted(map(tuple, rows.collect())) == [
        (7, "OHIO", 'Flood, "flash"', start, None, 2, 1.5, 10500.0, " high, wet "),
        (9, "OHIO", "Hail", None, datetime(2099, 2, 5, 0, 0, 1), None, None, 2e9, None),
        (11, "OHIO", "Hail", None, None, None, None, None, None),
        (12, "IOWA", "Hail", start, None, None, 3.0, None, "text"),
    ]


def test_wave_response_equals_a_plain_loop(spark, sf_tiny):
    def rows(name):
        return spark.read.parquet(f"{sf_tiny}/{name}.parquet").collect()

    events = jobs.storm_release_load(spark, sf_tiny).where("begin_time is not null and event_type is not null").collect()
    names = [re.match(r"StormEvents_details-ftp_v1\.0_d(\d{4})_", r.file_name) for r in rows("storm_lines")]
    years = {int(m[1]) for m in names if m}
    places = {s.station_key: s.state.upper() for s in rows("stations")}
    found, every = defaultdict(list), defaultdict(list)
    for r in rows("wave_readings"):
        if r.location not in places or r.wave_height_m is None or r.wave_height_m >= 30 or r.year not in years & set(range(2000, 2024)):
            continue
        try:
            at = datetime(r.year, r.month, r.day, r.hour, r.minute)
        except ValueError:
            continue
        every[r.location].append(r.wave_height_m)
        kinds = {
            e.event_type for e in events
            if (e.state or "").upper() == places[r.location]
            and e.begin_time <= at <= max(e.begin_time, e.end_time or e.begin_time) + timedelta(hours=72)
        }
        for kind in kinds:
            found[r.location, kind].append(r.wave_height_m)
    got = {(r.location, r.event_type): r for r in jobs.storm_wave_response(spark, sf_tiny).collect()}
    assert found and got.keys() == found.keys()
    for key, inside in found.items():
        rest = len(every[key[0]]) - len(inside)
        assert got[key].readings == len(inside)
        assert got[key].avg_wave_height_m == pytest.approx(sum(inside) / len(inside))
        if rest:
            assert got[key].other_avg_wave_height_m == pytest.approx((sum(every[key[0]]) - sum(inside)) / rest)
        else:
            assert got[key].difference is None
