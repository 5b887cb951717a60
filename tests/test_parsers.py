"""Edge cases of the line, CSV, feed and envelope parsers on rows built here.

All lines below are made up for the test.
"""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from swellkit.operators import cleaning as CL

HEADER = "#YY  MM DD hh mm WDIR WSPD GST  WVHT   DPD"
UNITS = "#yr  mo dy hr mn degT m/s  m/s     m   sec"


def _buoy(spark, lines):
    rows = [("f", i, line) for i, line in enumerate([HEADER, UNITS] + lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string").withColumn("location", F.lit("x"))
    return [(r.day, r.hour, r.wave_height_m, r.dominant_period_sec, r.wind_speed_ms)
            for r in CL.parse_buoy_lines(df).orderBy("day", "hour").collect()]


def test_buoy_line_rules(spark):
    got = _buoy(
        spark,
        [
            "2021 03 04 05 50 120 6.5 8.0 1.50 9.1",
            "2021 03 04 06 50 120 MM MM MM MM",
            "2021 03 04 07 50 999 99.0 99.0 99.00 99.00",
            "2021 03 04 08 50 120 100 8.0 30.00 100",
            "2021 03 04 09 50 120 6.5 8.0 0.00",
            "2021 03 04 10 50 bad 6.5 bad 1.49 9.1",
            "2021 03 04 11 50 120 6.5 8.0 1.20 bad",
            "2021 03 04 12 50 120 6.5 8.0",
            HEADER,
            "2021 02 30 00 00 120 6.5 8.0 2.00 9.1",
            "",
            "2021\t03\t04\t13\t50\t120\t6.5\t8.0\t1.70\t9.0\r",
            "2021 03 04 14 50 120 1d 8.0 1.10 9.0",
        ],
    )
    assert got == [
        (4, 5, 1.5, 9.1, 6.5),
        (4, 6, None, None, None),
        (4, 7, None, 99.0, 99.0),
        (4, 8, None, None, None),
        (4, 9, 0.0, None, 6.5),
        (4, 10, 1.49, 9.1, 6.5),
        (4, 13, 1.7, 9.0, 6.5),
        (30, 0, 2.0, 9.1, 6.5),
    ]


def test_storm_positional_fields(spark):
    lines = [
        "a,b,c,d,e,f,g,h,i,j,k,l",  # 12 fields: dropped
        ' 2005 ,"6",x,x," FLORIDA ",x,x,x,x,x,x,x,Flood',  # 13 fields
        "2005,6,x,x,TEXAS,x,x,x,x,\"Name, quoted\",x,x,Hail,x,x,x,x,2,x,x,x,x,1.5",  # quoted comma shifts
    ]
    df = spark.createDataFrame([("f", i, s) for i, s in enumerate(lines)], "file_name string, line_no int, line string")
    rows = [tuple(r) for r in CL.clean_storms_positional(df).orderBy("state").collect()]
    assert rows == [
        ("2005", "6", " FLORIDA ", "Flood", None, None, "NOAA_STORM_EVENTS"),
        ("2005", "6", "TEXAS", "x", "x", "x", "NOAA_STORM_EVENTS"),
    ]


def test_storm_csv_fields(spark):
    fields = ["2005", "6", "200506", "26", "  FLORIDA ", "12", "1", "2", "Z", "3", '"Dune, Shoal"', "KXE",
              "Flood", "a", "b", "0", "0", "1", "0", "", "", "Buoy", "", "", '"Narrative, with Georgia"']
    short = ",".join(fields[:12])
    df = spark.createDataFrame([("f", 1, ",".join(fields)), ("f", 2, short)], "file_name string, line_no int, line string")
    rows = [tuple(r) for r in CL.parse_storm_csv(df).collect()]
    assert rows == [("2005", "06", "Flood", "FLORIDA", None, "1")]


def test_overlapping_names_are_all_found(spark):
    names = ["VIRGINIA", "WEST VIRGINIA", "NEW YORK", "NEW YORK CITY", "YORK", "KANSAS", "ARKANSAS", "ST. JOHN", "A|B"]
    texts = ["IN WEST VIRGINIA", "NEW YORK CITY, NEW YORK", "NEW YORKS", "ARKANSAS KANSAS", "STX JOHN", "ST. JOHN A|B", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", CL.names_in(F.col("text"), names).alias("found")).collect()
    for r in rows:
        assert r.found is None if r.text is None else sorted(r.found) == sorted(n for n in names if n in r.text)
    assert spark.range(1).select(CL.names_in(F.lit("TEXAS"), [])).first()[0] == []


def test_storm_lines_meet_states_without_a_nested_loop(spark):
    lines = spark.createDataFrame([("f", 1, "Flood in West Virginia"), ("f", 0, "VIRGINIA")], "file_name string, line_no int, line string")
    stations = spark.createDataFrame([("a", "Virginia"), ("b", "West Virginia"), ("c", "Ohio"), ("d", None)], "station_key string, state string")
    found = CL.storms_by_location(lines, stations)
    assert {(r.location, r.line_no) for r in found.collect()} == {("a", 1), ("b", 1)}
    assert "NestedLoop" not in found._jdf.queryExecution().toString()
