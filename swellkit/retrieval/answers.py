"""Contexts from retrieved passages and the answer template."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The answer text: the question, the retrieved context, and a closing note.
ANSWER_TEMPLATE = (
    "Question: %s\n\n"
    "Relevant passages from the surf knowledge base:\n%s\n\n"
    "Answer: the passages above are the closest matches found for this question."
)


def assemble_context(neighbours: DataFrame, passages: DataFrame) -> DataFrame:
    """(query_id, context): the neighbours' passages in rank order joined by a blank
    line; neighbours without a passage are skipped. Each query has at most k
    neighbours, so its group is small."""
    joined = neighbours.join(passages, "neighbour_id", "inner")
    ordered = F.sort_array(F.collect_list(F.struct("neighbour_rank", "passage")))
    return joined.groupBy("query_id").agg(
        F.array_join(F.transform(ordered, lambda s: s["passage"]), "\n\n").alias("context")
    )


def wordings(questions: DataFrame) -> DataFrame:
    """(question, wording_id): every different question text once, named by the smallest id
    of the questions that have it."""
    return questions.groupBy("question").agg(F.min("question_id").alias("wording_id"))


def answers(questions: DataFrame, wordings: DataFrame, contexts: DataFrame) -> DataFrame:
    """(question_id, question, context, answer) for every question, with the context found for
    its wording; a question with no retrieved passage gets an empty context."""
    found = wordings.join(contexts, wordings["wording_id"] == contexts["query_id"]).select(F.col("question").alias("_wording"), "context")
    joined = questions.join(found, F.col("question").eqNullSafe(F.col("_wording")), "left")
    ctx = F.coalesce(F.col("context"), F.lit(""))
    return joined.select(
        "question_id",
        "question",
        ctx.alias("context"),
        F.format_string(ANSWER_TEMPLATE, F.col("question"), ctx).alias("answer"),
    )
