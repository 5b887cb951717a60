"""Sources and sinks by round trip on files written here. The archive lines are made
up for the test."""

from __future__ import annotations

import gzip
import os
import tempfile
import uuid

from swellkit.sources import raw, sinks


def test_landed_archive_lines(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    os.makedirs(f"{root}/batch=000001")
    body = "#YY MM\n#yr mo\n2021 03 04 05 50 120 6.5 8.0 1.50 9.1\n\n2021 03 04 06 50 120 MM MM MM MM\n"
    with gzip.open(f"{root}/batch=000001/b1h2021.txt.gz", "wt") as f:
        f.write(body)
    with open(f"{root}/batch=000001/b2h2022.txt", "w") as f:
        f.write("a\nb")
    rows = raw.landed_lines(spark, f"{root}/batch=*/*").collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(os.path.basename(r.file_name), []).append((r.line_no, r.line))
    assert sorted(by_file["b1h2021.txt.gz"]) == list(enumerate(body.split("\n")[:-1]))
    assert sorted(by_file["b2h2022.txt"]) == [(0, "a"), (1, "b")]


def test_storm_release_reader(spark):
    root = tempfile.mkdtemp(prefix="storms-")
    with open(f"{root}/StormEvents_details-ftp_v1.0_d2005_c20231203.csv", "w") as f:
        f.write('YEAR,STATE,EVENT_NARRATIVE\n2005,FLORIDA,"Calm, then ""gusty""\nand wet"\n2006,TEXAS,plain\n')
    rows = raw.storm_releases(spark, root).orderBy("YEAR").collect()
    assert [(r.YEAR, r.STATE, r.EVENT_NARRATIVE) for r in rows] == [
        ("2005", "FLORIDA", 'Calm, then "gusty"\nand wet'), ("2006", "TEXAS", "plain")]
    assert rows[0].file_name.startswith("StormEvents_details")


def test_keyed_json_and_json_sink(spark):
    root = tempfile.mkdtemp(prefix="json-")
    df = spark.createDataFrame([("a", "x\ny"), ("b", "ü")], "key string, payload string")
    doc = df.selectExpr("to_json(map_from_entries(collect_list(struct(key, payload))), map('pretty', 'true')) AS value")
    doc.coalesce(1).write.mode("overwrite").text(f"{root}/feed")
    back = raw.scan_keyed_json(spark, f"{root}/feed")
    assert sorted(map(tuple, back.collect())) == [("a", "x\ny"), ("b", "ü")]
    nested = spark.createDataFrame([(1, None, [1.5])], "id int, note string, values array<double>")
    sinks.write_json(nested, f"{root}/nested")
    text = "".join(open(os.path.join(f"{root}/nested", p)).read() for p in os.listdir(f"{root}/nested") if p.endswith(".json"))
    assert '"note":null' in text and '"values":[1.5]' in text


def test_csv_round_trip_keeps_values(spark):
    root = tempfile.mkdtemp(prefix="csv-")
    schema = "name string, h double, n int"
    df = spark.createDataFrame([(" pad ", 0.1 + 0.2, 1), ("", None, None), (None, 1e-7, 3), ('q"uo,te', 2.0, 4)], schema)
    sinks.write_csv(df, f"{root}/t")
    back = sinks.read_csv(spark, f"{root}/t", schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_tables_and_sql(spark):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    name = f"swellkit_table_{uuid.uuid4().hex[:8]}"
    assert sinks.replace_or_append_table(df, name) == 2
    assert sinks.replace_or_append_table(df, name, "append") == 4
    out = sinks.sql_over(spark, "SELECT sum(x) AS s FROM t WHERE x >= :low", {"t": df}, {"low": 2}).first()
    assert out.s == 2
