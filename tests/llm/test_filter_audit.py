"""The filter audit against plain loops over all orders, on rows made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from swellkit.llm import filter_audit, queries, tries

DOCS = "doc_id long, lang string, text string"


def fails(rows: list[tuple]) -> dict[int, set]:
    found = {}
    for i, _, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found[i] = {name for name, failed in {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any((t or "") == text and j < i for j, _, t in rows),
        }.items() if failed}
    return found


def made_up(n: int) -> list[tuple]:
    draw = random.Random(5)
    words = [f"w{i}é" for i in range(500)]
    head = " ".join(draw.choice(words) for _ in range(150))  # a long beginning that many texts share
    texts = ["", None, " ", "A B", head]
    for _ in range(n):
        text = draw.choice(["", head]) + " ".join(draw.sample(words, draw.choice([20, 120])) + ["x"] * draw.choice([0, 0, 60]))
        texts.append(draw.choice([text, text, text.upper(), text + "|", draw.choice(texts)]))
    ids = draw.sample(range(10 * n), len(texts))
    return [(i, draw.choice(["en", "de", None, ""]), t) for i, t in zip(ids, texts)]


def test_report_matches_plain_loops(spark, tmp_path):
    rows = made_up(150)
    labels = [(i, i % 2, int(i % 3 == 0)) for i, _, _ in rows[::2]]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    failed, good, toxic = fails(rows), {i for i, q, _ in labels if q}, {i for i, _, t in labels if t}
    want = {}
    for part in {lang or "" for _, lang, _ in rows}:
        ids, removed_by = [i for i, lang, _ in rows if (lang or "") == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            for step, f in enumerate(order, 1):
                here = [i for i in ids if not failed[i] & set(order[: step - 1])]
                gone = {i for i in here if f in failed[i]}
                removed_by[f] += len(gone)
                want[part, "".join(order), step] = [
                    len(here) - len(gone), len(gone), sum(f in failed[i] for i in ids) - len(gone),
                    sum(failed[i] == {f} for i in ids), len(gone & good), len(gone & toxic),
                ]
        for (p, order, step), values in want.items():
            if p == part:
                values.append(removed_by[order[step - 1]])
    got = {tuple(r[:3]): list(r[3:]) for r in queries.audit_filters(spark, str(tmp_path)).collect()}
    assert got == want


def test_copies_are_found_across_ranges_and_batches(spark):
    rows = made_up(400)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        table = spark.createDataFrame(rows, DOCS).repartition(5)
        assert len(tries.beginnings(table, "text", 20_000)) > 5
        got = {r.id: r.fails for r in filter_audit.failed_filters(table, range_bytes=20_000).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == {i: sum(1 << "ABCDE".index(f) for f in found) for i, found in fails(rows).items()}


def test_missing_and_repeated_ids_and_an_empty_table(spark):
    rows = [(None, "a", "t"), (None, "a", "t"), (4, "a", "t"), (4, "a", "t"), (9, "b", "t"), (None, "b", "only"), (None, "b", "only")]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], DOCS + ", fails int, range int")
    found = filter_audit.failed_filters(table).select("id", "part", (F.col("fails") >= filter_audit.REPEATED).alias("repeats")).collect()
    key = lambda r: (r[0] or 0, r[1], r[2])
    assert sorted(map(tuple, found), key=key) == sorted(
        [(None, "a", True)] * 2 + [(4, "a", False)] * 2 + [(9, "b", True)] + [(None, "b", False)] * 2, key=key
    )
    empty = filter_audit.failed_filters(spark.createDataFrame([], DOCS))
    assert filter_audit.audit_orders(empty.withColumns({"good": F.lit(True), "toxic": F.lit(True)})).count() == 0


def test_very_long_text_is_read_whole(spark):
    long = "\n".join(f"word{i}" for i in range(400_000))
    table = spark.createDataFrame([(1, "a", long), (2, "a", long + " |"), (3, "a", long)], DOCS)
    assert {r.id: r.fails for r in filter_audit.failed_filters(table).collect()} == {1: 0, 2: 8, 3: 16}
