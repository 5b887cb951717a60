"""Retrieval jobs: corpus, chunks, vectors, nearest neighbours, contexts and answers."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swellkit.functions.ordinal import ordinal_within
from swellkit.plans import batch
from swellkit.retrieval import answers as AN
from swellkit.retrieval import chunking as CH
from swellkit.retrieval import corpus as CO
from swellkit.retrieval import embedding as EM
from swellkit.retrieval import evaluation as EV
from swellkit.retrieval import knn as KN
from swellkit.session import cut_lineage, job_dir, prepare
from swellkit.settings import DEFAULTS, Settings
from swellkit.sources.tables import read_table


def table_to_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current score table rendered as the 'surf_scores' text document."""
    return CO.score_document(batch.surf_score_frame(spark, base_dir))


def load_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """The knowledge files of the three knowledge folders plus the current score document."""
    prepare(spark)
    files = read_table(spark, base_dir, "kb_documents")
    return CO.load_corpus(files, batch.surf_score_frame(spark, base_dir))


def chunk_documents(spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Chunks of the knowledge-base files, at most 500 characters with overlap."""
    prepare(spark)
    docs = CO.knowledge_documents(read_table(spark, base_dir, "kb_documents"))
    return CH.chunk_documents(docs, settings.chunk_size, settings.chunk_overlap)


def _numbered_chunks(chunks: DataFrame) -> DataFrame:
    numbered = ordinal_within(
        chunks.withColumn("_all", F.lit(0)), ["_all"], [F.col("source").asc(), F.col("chunk_no").asc()], "chunk_id"
    )
    return numbered.drop("_all")


def embed_chunks(spark: SparkSession, base_dir: str, encoder: EM.BatchEncoder | None = None) -> DataFrame:
    """Chunks and questions encoded by one encoder, the given one or one fitted on the
    chunks: (item_type, item_id, text, embedding)."""
    chunks = _numbered_chunks(chunk_documents(spark, base_dir))
    encode = encoder or partial(EM.encode, EM.fit_encoder(chunks))
    questions = read_table(spark, base_dir, "questions")
    c = encode(chunks).select(F.lit("chunk").alias("item_type"), F.col("chunk_id").alias("item_id"), "text", "embedding")
    q = encode(questions, "question").select(
        F.lit("question").alias("item_type"), F.col("question_id").alias("item_id"), "text", "embedding"
    )
    return c.unionByName(q)


VECTOR_SCHEMA = "vec_id bigint, source string, text string, embedding array<float>"


def vector_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored vectors joined to their documents, written and read back unchanged."""
    prepare(spark)
    vecs = read_table(spark, base_dir, "embeddings")
    docs = read_table(spark, base_dir, "documents")
    joined = vecs.join(docs, vecs["vec_id"] == docs["doc_id"], "inner").select("vec_id", "source", "text", "embedding")
    path = job_dir(spark, "vector_table", base_dir)
    joined.write.mode("overwrite").parquet(path)
    return spark.read.schema(VECTOR_SCHEMA).parquet(path)


def knn_join(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Every stored vector's k nearest other vectors by exact Euclidean distance."""
    vecs = read_table(prepare(spark), base_dir, "embeddings")
    return KN.knn_join(vecs, vecs, k, exclude_self=True, query_id="vec_id", query_vec="embedding",
                       cand_id="vec_id", cand_vec="embedding")


def assemble_context(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Each query vector's neighbour passages, nearest first, as one context."""
    neighbours = knn_join(spark, base_dir, k)
    docs = read_table(spark, base_dir, "documents").select(F.col("doc_id").alias("neighbour_id"), F.col("text").alias("passage"))
    return AN.assemble_context(neighbours, docs)


def _index_dir(spark: SparkSession, base_dir: str, encoder: EM.BatchEncoder | None) -> str:
    return job_dir(spark, f"rag_index-{encoder.name}" if encoder else "rag_index", base_dir)


def rag_index_build(
    spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS, encoder: EM.BatchEncoder | None = None
) -> DataFrame:
    """Build the retrieval index once: corpus (knowledge files and the score
    document), chunks, the encoder if it is fitted here, and the stored vector table."""
    prepare(spark)
    root = _index_dir(spark, base_dir, encoder)
    corpus = load_corpus(spark, base_dir)
    chunks = _numbered_chunks(CH.chunk_documents(corpus, settings.chunk_size, settings.chunk_overlap))
    chunks.write.mode("overwrite").parquet(f"{root}/chunks")
    stored_chunks = spark.read.parquet(f"{root}/chunks")
    encode = encoder
    if encoder is None:
        model = EM.fit_encoder(stored_chunks)
        model.write().overwrite().save(f"{root}/encoder")
        encode = partial(EM.encode, model)
    vectors = encode(stored_chunks).select("chunk_id", "source", "chunk_no", "text", "embedding")
    vectors.write.mode("overwrite").parquet(f"{root}/vectors")
    return spark.read.parquet(f"{root}/vectors")


def _index(spark: SparkSession, base_dir: str, encoder: EM.BatchEncoder | None) -> tuple[DataFrame, Callable[..., DataFrame]]:
    root = _index_dir(spark, base_dir, encoder)
    try:
        vectors = spark.read.parquet(f"{root}/vectors")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err) and "Input path" not in str(err):
            raise
        vectors = rag_index_build(spark, base_dir, encoder=encoder)
    return vectors, encoder or partial(EM.encode, PipelineModel.load(f"{root}/encoder"))


def answer_questions(
    spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS, encoder: EM.BatchEncoder | None = None
) -> DataFrame:
    """Every question answered at once: encoded with the index's encoder, matched to
    its three nearest chunks, the chunks assembled into a context and the answer
    template filled. Questions in the same words share one search."""
    prepare(spark)
    vectors, encode = _index(spark, base_dir, encoder)
    questions = read_table(spark, base_dir, "questions")
    wordings = cut_lineage(AN.wordings(questions))
    neighbours = KN.knn_join(encode(wordings, "question"), vectors, settings.top_k, query_id="wording_id", query_vec="embedding",
                             cand_id="chunk_id", cand_vec="embedding")
    passages = vectors.select(F.col("chunk_id").alias("neighbour_id"), F.col("text").alias("passage"))
    contexts = AN.assemble_context(neighbours, passages)
    return AN.answers(questions, wordings, contexts)


def retrieval_evaluation(
    spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS, encoder: EM.BatchEncoder | None = None
) -> DataFrame:
    """Whether the longest paragraph of each knowledge file, asked as a question, finds a chunk
    of that file among the nearest, with the given encoder or one fitted on the chunks."""
    prepare(spark)
    docs = CO.knowledge_documents(read_table(spark, base_dir, "kb_documents"))
    chunks = cut_lineage(_numbered_chunks(CH.chunk_documents(docs, settings.chunk_size, settings.chunk_overlap)))
    encode = encoder or partial(EM.encode, EM.fit_encoder(chunks))
    asked = ordinal_within(EV.longest_paragraphs(docs).withColumn("_all", F.lit(0)), ["_all"], [F.col("source").asc()], "question_id")
    asked = cut_lineage(asked.select("question_id", "source", "question"))
    neighbours = KN.knn_join(encode(asked, "question"), encode(chunks), settings.top_k, query_id="question_id",
                             query_vec="embedding", cand_id="chunk_id", cand_vec="embedding")
    return EV.found_ranks(asked, neighbours, chunks, docs)
