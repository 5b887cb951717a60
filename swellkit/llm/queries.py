"""The operators applied to the stored tables; each takes (spark, folder of tables)."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swellkit.llm import chat, filter_audit, merkle, mixing, near_copies, near_vectors, nearest, packing, personal_data, quality, sharding, token_counts, toxicity
from swellkit.sources.tables import read_table

SHARDS = sharding.even_tree(regions=2, racks=3, shards=4)


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents on 24 shards, with the shard each would have after adding one more."""
    documents = read_table(spark, base_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return sharding.shard_rows(documents, "doc_id", SHARDS, sharding.with_new_region(SHARDS, 24))


def mix_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "source", mixing.count_words(F.col("text")).alias("size"))
    mixed = mixing.mix_sources(documents, "doc_id", "source", "size")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def collapse_conversations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversation that is not the beginning of a longer one, rendered as text."""
    return chat.maximal_conversations(read_table(spark, base_dir, "conversations"))


def near_copy_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies of every document, on runs of two words."""
    return near_copies.near_copies(read_table(spark, base_dir, "documents"), size=2)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest.nearest_neighbours(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def near_copy_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies of every vector, among those with its label."""
    return near_vectors.near_vectors(read_table(spark, base_dir, "embeddings"))


def _tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_token_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, base_dir, "documents"), _tokenizer_file("word_bpe_49k.json"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document under a unigram tokenizer with a public vocabulary."""
    return token_counts.count_tokens(read_table(spark, base_dir, "documents"), _tokenizer_file("piece_bpe_32k.model"))


def find_private_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.find_personal_data(read_table(spark, base_dir, "documents"))


def _toxicity_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")


def judge_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is junk and toxic, and which ones are rejected."""
    return toxicity.score_toxicity(read_table(spark, base_dir, "documents"), _toxicity_labels(spark, base_dir))


def prove_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A Merkle manifest of all documents, one tree per language, and what it finds when about a
    third of the texts are lower-cased: their leaves no longer lead to the root."""
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    documents = read_table(spark, base_dir, "documents").select(
        "doc_id", "lang", merkle.leaf_digest(*fields, F.col("text")).alias("leaf"),
        F.when(changed, merkle.leaf_digest(*fields, lowered)).alias("changed_leaf"),
    )
    proven = merkle.add_proofs(documents, "lang", "doc_id")
    folded = proven.withColumn("folded_root", merkle.fold(F.coalesce("changed_leaf", "leaf"), F.col("proof")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", merkle.path_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def audit_filters(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five document filters remove in each of their orders, by language."""
    failed = filter_audit.failed_filters(read_table(spark, base_dir, "documents"))
    labels = read_table(spark, base_dir, "labels").groupBy(F.col("doc_id").alias("id")).agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic")
    )
    return filter_audit.audit_orders(failed.join(labels, "id", "left"))


def judge_text_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule statistics of every document, and which ones fixed rules and unusual statistics reject."""
    labels = read_table(spark, base_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    return quality.judge_quality(read_table(spark, base_dir, "documents"), labels)
