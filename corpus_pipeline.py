"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame; all but the last
keep the columns of ``documents``. Every stage works on what the one before it kept.
"""

from __future__ import annotations

import os
import uuid
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swellkit.llm.mixing import count_words, mix_sources
from swellkit.llm.near_copies import near_copies
from swellkit.llm.packing import pack_documents
from swellkit.llm.personal_data import mask_personal_data
from swellkit.llm.toxicity import without_toxic
from swellkit.session import stored_meanwhile, work_dir
from swellkit.sources.sinks import store_run
from swellkit.sources.tables import read_table


def number_rows(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``doc`` with its number as ``row``, stored so that it stays the same
    however often the rows are read. A doc_id may be missing or repeated; a row's number never is."""
    path = f"{work_dir(spark)}/corpus/{uuid.uuid4().hex}/numbered"
    docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")).write.parquet(path)
    return spark.read.parquet(path)


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the toxicity chain accepts; it learns from the ``labels`` table."""
    labels = read_table(spark, base_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    return without_toxic(docs, labels)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One row of each group of near copies, the one with the smallest doc_id. Rows without a
    doc_id take part and come last; of rows that repeat a doc_id, the first one counts."""
    rows = number_rows(spark, docs)
    groups = near_copies(rows.select(F.col("row").alias("doc_id"), "doc.text")).select(F.col("doc_id").alias("row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row"))
    kept = groups.join(rows.select("row", "doc.doc_id"), "row").groupBy("component_id").agg(first.alias("first"))
    return rows.join(kept.select("first.row"), "row", "left_semi").select("doc.*")


def mask_private(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once or twice. Each row
    counts for itself, with or without a doc_id."""
    rows = number_rows(spark, docs)
    mixed = mix_sources(rows.select("row", "doc.source", count_words(F.col("doc.text")).alias("size")), "row", "source", "size")
    taken = mixed.where("copies > 0").select("row", F.sequence(F.lit(1), F.col("copies")).alias("copies"))
    return rows.join(taken, "row").select("doc", F.explode("copies")).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token pieces of the documents with their sequences and places."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near copies", drop_near_copies),
    ("mask personal data", mask_private),
    ("mix sources", mix),
    ("pack sequences", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages in order. Each result is stored in the shared working folder and read again, so
    a lost executor never costs more than the stage at work. A result is removed once the next
    one is stored; the last one stays."""
    docs, before = read_table(spark, base_dir, "documents"), ExitStack()
    try:
        for _, stage in STAGES[:-1]:
            now = ExitStack()
            docs = now.enter_context(stored_meanwhile(stage(spark, docs, base_dir)))
            before.close()
            before = now
        return store_run(STAGES[-1][1](spark, docs, base_dir), f"{work_dir(spark)}/corpus")
    finally:
        before.close()
