"""Operators keep large ids beside missing ones, and read long texts to their end."""

from __future__ import annotations

import os

import numpy as np
import pytest

import corpus_pipeline
from swellkit.llm import near_copies, near_vectors, packing, personal_data, token_counts, toxicity

BIG = 9007199254740993  # not a whole number in double precision
TEXT = "sand reef tide swell wind foam gull"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(BIG, TEXT, "a", BIG, 1, 2), (None, TEXT + " surf", "a", None, 1, 2), (3, None, None, BIG, 1, 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, row int, copies int").coalesce(1)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(BIG, 0, 0)], "doc_id long, junk int, toxic int")


def test_ids_stay_whole(docs, labels):
    vocabularies = os.environ["TOKENIZER_DIR"]
    for found in (
        near_copies.near_copies(docs),
        packing.pack_documents(docs, f"{vocabularies}/word_bpe_49k.json"),
        token_counts.count_tokens(docs, f"{vocabularies}/piece_bpe_32k.model"),
        personal_data.find_personal_data(docs),
        toxicity.score_toxicity(docs, labels),
    ):
        assert {r.doc_id for r in found.collect()} == {BIG, None, 3}
    for whole in (personal_data.mask_personal_data(docs), toxicity.without_toxic(docs, labels)):
        assert whole.columns == docs.columns
        assert {tuple(r) for r in whole.collect()} == {tuple(r) for r in docs.collect()}


def test_columns_named_like_the_pipelines_own_survive(spark, docs):
    for stage in (corpus_pipeline.drop_near_copies, corpus_pipeline.mix):
        found = stage(spark, docs, "")
        assert found.columns == docs.columns
        assert {(r.row, r.copies) for r in found.collect()} == {(1, 2)}


def test_capitals_are_counted_to_the_end_of_a_long_text():
    mixed = "aB" * 10_000
    assert set(toxicity.style(mixed)) & set(toxicity.style("aB" * 8_200)) >= {toxicity.style(mixed)[1]}
    assert toxicity.style(mixed)[1] != toxicity.style("ab" * 10_000)[1]
    assert toxicity.style("É" * 10)[1] == toxicity.style("E" * 10)[1]


def test_vectors_of_two_lengths_keep_their_links(spark):
    draw = np.random.default_rng(0)
    rows = []
    for width, groups in ((32, 120), (64, 80)):
        for _ in range(groups):
            centre = np.append(np.zeros(width // 2), draw.normal(size=width // 2))  # all in the second half
            rows += [(len(rows) + i, (centre + 0.05 * draw.normal(size=width)).tolist(), 1) for i in range(2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert np.mean([r.n_links > 0 for r in near_vectors.near_vectors(table).collect()]) > 0.97
