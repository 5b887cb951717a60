"""Stages of the corpus pipeline on documents made up for the tests."""

from __future__ import annotations

import os

import corpus_pipeline
from swellkit.session import work_dir

DOCS = "doc_id long, text string, source string"
TEXTS = [" ".join(f"{word}{i}" for word in ("sand", "reef", "tide", "swell", "wind", "foam", "gull")) for i in range(8)]


def test_documents_without_an_id_stay(spark):
    df = spark.createDataFrame([(None if i % 2 else i, text, "a") for i, text in enumerate(TEXTS)], DOCS)
    assert sorted(r.text for r in corpus_pipeline.drop_near_copies(spark, df, "").collect()) == TEXTS
    # One source is taken one and a half times, so each text comes once or twice.
    mixed = [r.text for r in corpus_pipeline.mix(spark, df, "").collect()]
    assert set(mixed) == set(TEXTS) and len(mixed) == 12


def test_one_row_of_each_group_stays(spark):
    ids = [(None, 0), (7, 0), (5, 0), (5, 0), (3, 1), (3, 1), (3, 2), (None, 3), (None, 3)]
    df = spark.createDataFrame([(i, TEXTS[t], "a") for i, t in ids], DOCS)
    got = sorted((r.text, r.doc_id) for r in corpus_pipeline.drop_near_copies(spark, df, "").collect())
    assert got == list(zip(TEXTS[:4], [5, 3, 3, None]))


def test_run_keeps_only_its_last_result(spark, sf_tiny):
    packed = corpus_pipeline.run(spark, sf_tiny)
    assert packed.count() > 0 and "sequence_id" in packed.columns
    meanwhile = f"{work_dir(spark)}/meanwhile"
    assert not [name for name in os.listdir(meanwhile.removeprefix("file:"))]
