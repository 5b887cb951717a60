"""Measuring retrieval: a passage of a document, asked as a question, should lead back to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 20


def longest_paragraphs(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Each document's longest paragraph as ``question``, the first of equally long ones, if it
    has ``least_words`` or more. Blank lines separate paragraphs."""
    paragraphs = F.transform(F.split("content", r"\n[ \t\r\n]*\n"), lambda p: F.regexp_replace(p, r"^[ \t\r\n]+|[ \t\r\n]+$", ""))
    ranked = F.transform(paragraphs, lambda p, i: F.struct(F.length(p).alias("size"), (-i).alias("place"), p.alias("text")))
    asked = documents.withColumn("question", F.array_max(ranked)["text"])
    return asked.where(F.regexp_count("question", F.lit(r"[^ \t\r\n]+")) >= least_words)


def found_ranks(questions: DataFrame, neighbours: DataFrame, chunks: DataFrame, documents: DataFrame) -> DataFrame:
    """The position of the first neighbour of each question (question_id, source, question) that
    comes from a document with the same content as its own; NULL if there is none."""
    content = documents.select("source", F.sha2("content", 256).alias("content_hash"))
    origin = chunks.select(F.col("chunk_id").alias("neighbour_id"), "source").join(content, "source").drop("source")
    found = neighbours.withColumnRenamed("query_id", "question_id").join(origin, "neighbour_id")
    own = questions.join(content, "source").select("question_id", "content_hash")
    ranks = found.join(own, ["question_id", "content_hash"]).groupBy("question_id").agg(F.min("neighbour_rank").alias("found_rank"))
    return questions.join(ranks, "question_id", "left").select("source", "question", "found_rank")
