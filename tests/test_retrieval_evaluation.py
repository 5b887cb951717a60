"""Passages asked as questions lead back to their documents."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

from swellkit.plans.retrieval import retrieval_evaluation
from swellkit.retrieval.corpus import knowledge_documents
from swellkit.retrieval.embedding import BatchEncoder
from swellkit.retrieval.evaluation import longest_paragraphs
from swellkit.sources.tables import read_table


def longest(content: str) -> str:
    lines, parts = content.split("\n"), [[]]
    for line in lines:
        parts[-1].append(line) if line.strip(" \t\r") else parts.append([])
    return max(("\n".join(p).strip(" \t\r\n") for p in parts), key=len)


def test_longest_paragraph(spark):
    texts = ["one two\n \t\r\nthree four", "  \n\n a b c d\r\n\r\nsix", "", " \n ", "a\nb\n\nc d"]
    rows = spark.createDataFrame([(t,) for t in texts], "content string")
    got = {r.content: r.question for r in longest_paragraphs(rows, 0).collect()}
    assert got == {t: longest(t) for t in texts}


def test_most_questions_find_their_document(spark, sf_small):
    rows = retrieval_evaluation(spark, sf_small).collect()
    docs = knowledge_documents(read_table(spark, sf_small, "kb_documents")).collect()
    want = {d.source: longest(d.content) for d in docs}
    assert {r.source: r.question for r in rows} == {s: q for s, q in want.items() if len(re.findall("[^ \t\r\n]+", q)) >= 20}
    assert sum(r.found_rank is None for r in rows) <= 0.1 * len(rows)
    assert {r.found_rank for r in rows} <= {1, 2, 3, None}


def test_encoder_of_the_caller(spark, sf_tiny):
    """An encoder that tells nothing apart finds few documents."""
    blind = BatchEncoder("blind", lambda: lambda texts: np.zeros((len(texts), 4), dtype="float32"))
    found = retrieval_evaluation(spark, sf_tiny, encoder=blind)
    assert found.where(F.col("found_rank").isNotNull()).count() < found.count()
