"""Quality rules against plain counts and on held-out texts, made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np

from swellkit.llm import isolation, quality
from swellkit.llm.rule_statistics import STATISTICS, rule_statistics


def plain_statistics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = text.split("\n")
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(8)}
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:i] for i, line in enumerate(lines)),
        len(inside), sum(a == b for a, b in zip(words, words[1:])),
    )


def made_up_text(draw: random.Random, junk: bool) -> str:
    words = ["".join(draw.choice(["ka", "lo", "mi", "ru", "te", "són"]) for _ in range(draw.randint(1, 4))) for _ in range(draw.randint(25, 150))]
    if junk:
        words = [w + draw.choice(["|", "$$$", "<>"]) for w in words]
    return " ".join(words)


def test_statistics_match_plain_counts():
    draw = random.Random(2)
    texts = ["", " \n\t", "one", "a b c d e f g h", "a\n\n a\na\n\x0b\na", "x " * 20, "é|# é", "a b c d e f g h a b c d e f g h", "A a A a\x1cb"]
    for _ in range(60):
        few = [draw.choice("abcdé|") for _ in range(draw.randint(1, 60))]
        texts.append("".join(w + draw.choice([" ", "\n", "  "]) for w in few * draw.randint(1, 3)))
    assert [tuple(r) for r in rule_statistics(texts).tolist()] == [plain_statistics(t) for t in texts]
    assert [tuple(*rule_statistics([t]).tolist()) for t in texts] == [plain_statistics(t) for t in texts]


def test_held_out_junk_is_rejected_and_good_texts_stay(spark):
    draw = random.Random(3)
    junk = {i: draw.random() < 0.15 for i in range(1200)}
    rows = [(i, made_up_text(draw, bad)) for i, bad in junk.items()]
    labels = spark.createDataFrame([(i, not bad) for i, bad in junk.items() if i < 800], "doc_id long, good boolean")
    found = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()
    held = [r for r in found if r.doc_id >= 800]
    assert np.mean([r.kept for r in held if junk[r.doc_id]]) < 0.05
    assert np.mean([r.kept for r in held if not junk[r.doc_id]]) > 0.97


def test_odd_rows(spark):
    big = 9007199254740993  # not a whole number in double precision
    good = " ".join(f"word{i}" for i in range(30))
    rows = [(big, good), (None, good), (2, None), (3, ""), (4, "short"), (5, "on and on " * 400_000), (big, good)]
    labels = spark.createDataFrame([], "doc_id long, good boolean")
    found = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in found) == [(0, True), (2, False), (3, False), (4, False), (5, False), (big, True), (big, True)]
    assert {r.doc_id: r.n_words for r in found}[5] == 1_200_000
    assert quality.judge_quality(spark.createDataFrame([], "doc_id long, text string"), labels).columns == ["doc_id", *STATISTICS, "base_failed", "anomaly", "kept"]


def test_path_lengths_single_out_a_lone_row():
    x = np.random.default_rng(0).normal(size=(500, 3))
    forest = isolation.grow_forest(x, np.zeros((0, 3)))
    scores = forest.anomaly(np.concatenate([x, [[9.0, -9.0, 9.0]]]))
    assert scores.argmax() == 500 and scores[:500].mean() < 0.55
    assert isolation.calibrate(scores, np.zeros(501, bool)) == np.inf


def test_every_labelled_text_counts(spark):
    """Made-up texts: the few junk ones are those that come last in a hash order of many."""
    junk = "xxhash64(id) > 9200000000000000000"
    rows = spark.range(30_000).selectExpr(
        "id AS doc_id", f"{junk} AS junk",
        f"array_join(transform(sequence(1, 25), i -> concat('word', i * (1 + id % 7))), ' ') || if({junk}, repeat('|', 30), '') AS text")
    found = quality.judge_quality(rows.select("doc_id", "text"), rows.selectExpr("doc_id", "NOT junk AS good"))
    groups = found.join(rows, "doc_id").groupBy("junk", "kept").count().collect()
    assert {(r.junk, r.kept) for r in groups} == {(True, False), (False, True)}
