"""Jobs continue where they stopped when new files land, and unusual lines neither stop nor
leave a load. Tables are folders of part files named by URI, copied or made up by the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from swellkit.functions import columns as C
from swellkit.operators import cleaning
from swellkit.plans import ingest


def put(df, folder, name: str) -> None:
    df.coalesce(1).write.mode("append").parquet(f"file://{folder}/{name}.parquet")


def stored_files(df) -> set[str]:
    return set(df.inputFiles())


def test_new_storm_year_is_appended_alone(spark, sf_small, tmp_path):
    lines = spark.read.parquet(f"{sf_small}/storm_lines.parquet")
    put(spark.read.parquet(f"{sf_small}/stations.parquet"), tmp_path, "stations")
    put(lines.where("file_name NOT LIKE '%_d2015_%'"), tmp_path, "storm_lines")
    first = ingest.storm_ingest(spark, f"file://{tmp_path}")
    before, n = stored_files(first), first.count()
    put(lines.where("file_name LIKE '%_d2015_%'"), tmp_path, "storm_lines")
    second = ingest.storm_ingest(spark, f"file://{tmp_path}")
    new = spark.read.parquet(*(stored_files(second) - before))
    assert new.count() == second.count() - n > 0
    assert {r.year for r in new.select("year").distinct().collect()} == {"2015"}


def feed_body(hour: int, height: float) -> str:
    """A made-up feed with one reading."""
    return f"#YY MM DD hh mm WDIR WSPD GST WVHT DPD APD MWD PRES ATMP WTMP DEWP VIS PTDY TIDE\n#yr\n2024 07 01 {hour} 00 200 5.0 6.0 {height} 9.0 6.0 210 1015 20 21 15 MM MM MM\n"


def test_storm_line_with_an_open_quote_needs_thirteen_fields(spark):
    lines = [('2015,5,201505,3,TEXAS,48,1,2,C,3,"A, B, C, D',), ('2015,5,201505,3,TEXAS,48,1,2,C,3,A,WFO,Hail,"x, y',)]
    got = cleaning.parse_storm_csv(spark.createDataFrame(lines, "line string")).collect()
    assert [r.event_type for r in got] == ["Hail"]


def test_storm_lines_keep_an_empty_type_and_drop_short_ones(spark):
    full = '2015,5,201505,3,TEXAS,48,1,2,C,3,"A, B",WFO,,x,y,0,0,1,0,,,S,,,"a, ""b"""'
    short = '2015,5,201505,3,TEXAS,48,1,2,C,3,"A, B",WFO'
    got = cleaning.parse_storm_csv(spark.createDataFrame([(full,), (short,)], "line string")).collect()
    assert [(r.event_type, r.state, r.deaths_direct) for r in got] == [("", "TEXAS", "1")]


def test_oversized_number_is_missing(spark):
    row = spark.range(1).select(C.token_int(F.lit("99999999999")).alias("a"), C.token_int(F.lit("12")).alias("b")).first()
    assert tuple(row) == (None, 12)
