"""The retrieval corpus: knowledge-base files plus documents rendered from tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Knowledge folders read into the corpus (files directly inside, not in subfolders).
KNOWLEDGE_FOLDERS = ("knowledge_base/guides", "knowledge_base/research", "knowledge_base/station_notes")


def knowledge_documents(files: DataFrame, folders=KNOWLEDGE_FOLDERS) -> DataFrame:
    """``(source, content)`` of every ``.txt`` file directly inside a knowledge folder;
    empty files and copies under other names are kept."""
    alternatives = "|".join(f.replace(".", r"\.") for f in folders)
    pattern = rf"^({alternatives})/[^/]+\.txt$"
    return files.filter(F.col("source").rlike(pattern)).select("source", "content")


def score_document(scores: DataFrame) -> DataFrame:
    """The score table rendered as one text document: a title line, then one line per
    station in rank order, each ending with a newline.

    The table has one row per station, so the lines are gathered in one group.
    """
    line = F.format_string(
        "%s: score %s rank %d", F.col("location_name"), F.col("surf_potential_score").cast("string"), F.col("rank")
    )
    ordered = scores.select(F.struct("rank", "location_key", line.alias("line")).alias("r"))
    lines = F.transform(F.sort_array(F.collect_list("r")), lambda r: F.concat(r["line"], F.lit("\n")))
    return ordered.agg(
        F.lit("surf_scores").alias("source"),
        F.concat(F.lit("Surf Potential Rankings:\n"), F.array_join(lines, "")).alias("content"),
    )


def load_corpus(files: DataFrame, scores: DataFrame) -> DataFrame:
    return knowledge_documents(files).unionByName(score_document(scores))
