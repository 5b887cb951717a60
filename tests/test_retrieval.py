"""Chunking invariants, the exact kNN join against brute force, and the answer job.
Texts and vectors here are made up for the test."""

from __future__ import annotations

import math
import os
import random
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from swellkit.plans import retrieval
from swellkit.retrieval import chunking as CH
from swellkit.retrieval import knn as KN
from swellkit.retrieval.embedding import BatchEncoder


def test_chunks_bounded_and_covering():
    rng = random.Random(7)
    words = ["swell", "reef", "tide", "gale", "buoy", "x" * 1200, "set"]
    text = "\n\n".join(" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(30))
    chunks = CH.split_text(text, 500, 50)
    assert all(0 < len(c) <= 500 for c in chunks)
    covered = "".join(chunks)
    for token in set(text.split()):
        assert token[:500] in covered


def test_chunk_edge_documents():
    assert CH.split_text("", 500, 50) == []
    assert CH.split_text("   \n\t ", 500, 50) == []
    exact = "a" * 500
    assert CH.split_text(exact, 500, 50) == [exact]
    long_word = "b" * 1200
    parts = CH.split_text(long_word, 500, 50)
    assert all(len(p) <= 500 for p in parts) and parts[0] == "b" * 500 and len(parts) == 3
    paras = "first paragraph\n\nsecond paragraph"
    assert CH.split_text(paras, 500, 50) == [paras]
    assert CH.split_text(paras, 20, 0) == ["first paragraph", "second paragraph"]


def test_passages_leave_nothing_out_and_overlap_at_words():
    draw = random.Random(1)
    for _ in range(200):
        text = "".join(draw.choice(["surf", "a", "tide. ", " ", " ", "\n", "\n\n", "\r\n", "é" * 30]) for _ in range(draw.randint(1, 200)))
        places, reached = list(CH.passages(text, 60, 12)), 0
        for start, end in places:
            assert start <= reached and reached - start <= 12 and 0 < end - start <= 60
            assert start in (0, reached) or text[start - 1].isspace()
            reached = end
        assert reached == len(text)


def test_encoder_of_the_caller_serves_chunks_and_questions(spark, sf_tiny, tmp_path):
    loads = str(tmp_path)

    def load():
        open(f"{loads}/{uuid.uuid4().hex}", "w").close()

        def letters(texts):
            return np.array([[t.lower().count(c) + 1e-3 for c in "etaoinsh"] for t in texts.tolist()], np.float32)

        return letters

    encoder = BatchEncoder("letters", load, batch_size=8)
    rows = retrieval.embed_chunks(spark, sf_tiny, encoder).collect()
    assert {r.item_type for r in rows} == {"chunk", "question"}
    for r in rows:
        assert np.allclose(r.embedding, [r.text.lower().count(c) + 1e-3 for c in "etaoinsh"])
    assert 0 < len(os.listdir(loads)) <= 8 < len(rows) / 8  # loaded once per worker, not per batch
    answers = retrieval.answer_questions(spark, sf_tiny, encoder=encoder)
    assert answers.count() == spark.read.parquet(f"{sf_tiny}/questions.parquet").count()


def test_chunk_job_keeps_sources(spark, sf_small):
    chunks = retrieval.chunk_documents(spark, sf_small).collect()
    assert chunks and all(len(c.text) <= 500 for c in chunks)
    assert all(c.source.startswith("knowledge_base/") for c in chunks)


def _brute(vectors, k, exclude_self):
    out = {}
    for qid, q in vectors:
        if q is None or any(v is None for v in q):
            continue
        cands = []
        for cid, c in vectors:
            if c is None or any(v is None for v in c) or len(c) != len(q) or (exclude_self and cid == qid):
                continue
            d = math.sqrt(sum((a - b) ** 2 for a, b in zip(q, c)))
            cands.append((d, cid))
        out[qid] = [cid for _, cid in sorted(cands)[:k]]
    return {q: v for q, v in out.items() if v}


def test_knn_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 8))
    vectors = []
    for i in range(300):
        v = centres[i % 4] + rng.normal(scale=0.3, size=8)
        vectors.append((i, [float(round(x, 2)) for x in v]))
    vectors += [(300, vectors[5][1]), (301, vectors[5][1]), (302, None), (303, [1.0, None] + [0.0] * 6), (304, [0.5] * 5)]
    df = spark.createDataFrame(vectors, "id long, vec array<double>")
    got = {}
    for r in KN.knn_join(df, df, 3, exclude_self=True, block_rows=37).collect():
        got.setdefault(r.query_id, []).append((r.neighbour_rank, r.neighbour_id))
    got = {q: [n for _, n in sorted(v)] for q, v in got.items()}
    assert got == _brute(vectors, 3, True)


def test_knn_of_clustered_vectors_visits_nearby_cells_only(spark, monkeypatch):
    """Forty made-up clusters far apart, one with many copies of a vector, away from the origin."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 8)) * 50 + 1000
    vectors = centres[np.arange(2000) % 40] + rng.normal(size=(2000, 8)) * 0.1
    vectors[::40][:30] = vectors[0]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id bigint, vec array<double>")
    visited, search = [], KN._search

    def counted(visits, *args):
        visited.append(visits.agg(F.avg(F.size("cells"))).first()[0])
        return search(visits, *args)

    monkeypatch.setattr(KN, "_search", counted)
    got = {(r.query_id, r.neighbour_rank): (r.neighbour_id, r.distance) for r in KN.knn_join(df, df, 3, exclude_self=True, cell_rows=20, block_rows=64).collect()}
    assert len(visited) == 2 and visited[1] < 8
    for i, v in enumerate(vectors):
        d = np.sqrt(np.square(vectors - v).sum(axis=1))
        want = [int(j) for j in np.lexsort((np.arange(2000), d)) if j != i][:3]
        assert [got[i, r][0] for r in (1, 2, 3)] == want
        assert [got[i, r][1] for r in (1, 2, 3)] == pytest.approx([d[j] for j in want])


def test_knn_sends_spread_vectors_a_few_times_only(spark, monkeypatch):
    """Made-up vectors without clusters, so that every query visits all forty cells."""
    vectors = np.random.default_rng(6).normal(size=(2000, 16))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id bigint, vec array<double>")
    sent, top_k = spark.sparkContext.accumulator(0), KN._block_top_k

    def counted(*args):
        run = top_k(*args)

        def count(queries, cands):
            sent.add(len(queries) + len(cands))
            return run(queries, cands)

        return count

    monkeypatch.setattr(KN, "_block_top_k", counted)
    result = KN.knn_join(df, df, 3, exclude_self=True, cell_rows=50)
    got = {(r.query_id, r.neighbour_rank): r.neighbour_id for r in result.collect()}
    assert 4000 <= sent.value <= 12_000
    for i in range(0, 2000, 97):
        order = np.argsort(np.square(vectors - vectors[i]).sum(axis=1), kind="stable")
        assert [got[i, r] for r in (1, 2, 3)] == order[1:4].tolist()


def test_knn_more_neighbours_than_candidates(spark):
    df = spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, 0.0])], "id long, vec array<double>")
    rows = KN.knn_join(df, df, 5, exclude_self=True).collect()
    assert sorted((r.query_id, r.neighbour_id) for r in rows) == [(1, 2), (2, 1)]


def test_answers_cover_every_question(spark, sf_small):
    answers = retrieval.answer_questions(spark, sf_small)
    questions = spark.read.parquet(f"{sf_small}/questions.parquet")
    assert answers.count() == questions.count()
    sample = answers.filter("length(context) > 0").first()
    assert sample.question in sample.answer and sample.context in sample.answer


def test_questions_in_the_same_words_share_one_search(spark, sf_tiny, monkeypatch):
    """Made-up questions, one asked forty times and one without text."""
    texts = ["When is the reef calm?"] * 40 + ["Which buoy reports the highest waves?", None, None]
    asked = spark.createDataFrame(list(enumerate(texts)), "question_id bigint, question string")
    read, search, searched = retrieval.read_table, KN.knn_join, []

    def counted(queries, *args, **named):
        searched.append(queries.count())
        return search(queries, *args, **named)

    monkeypatch.setattr(retrieval, "read_table", lambda s, d, name: asked if name == "questions" else read(s, d, name))
    monkeypatch.setattr(KN, "knn_join", counted)
    rows = retrieval.answer_questions(spark, sf_tiny).collect()
    assert searched == [3]
    assert sorted((r.question_id, r.question) for r in rows) == list(enumerate(texts))
    assert all(r.context and r.context in r.answer for r in rows)
    assert len({r.answer for r in rows}) == 3
