"""Text encoder shared by chunks and questions.

The default encoder is lexical: lower-cased word tokens hashed into a fixed
number of dimensions, weighted by inverse document frequency learned from the
chunks, and scaled to unit length, so Euclidean distance orders neighbours like
cosine similarity. ``BatchEncoder`` puts any other model in its place, such as a
semantic sentence encoder.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, Normalizer, RegexTokenizer
from pyspark.ml.functions import predict_batch_udf, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

DIMENSIONS = 256


def fit_encoder(texts: DataFrame, text_col: str = "text", dimensions: int = DIMENSIONS) -> PipelineModel:
    stages = [
        RegexTokenizer(inputCol="text", outputCol="_tokens", pattern=r"\W+", toLowercase=True),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=dimensions),
        IDF(inputCol="_tf", outputCol="_tfidf"),
        Normalizer(inputCol="_tfidf", outputCol="_unit", p=2.0),
    ]
    return Pipeline(stages=stages).fit(texts.select(F.coalesce(F.col(text_col), F.lit("")).alias("text")))


def encode(model: PipelineModel, df: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``embedding`` (array<float>) for the text column (NULL text encodes as
    empty); the encoder's scratch columns are dropped."""
    prepared = df.withColumn("text", F.coalesce(F.col(text_col), F.lit("")))
    out = model.transform(prepared)
    return out.withColumn("embedding", vector_to_array("_unit", "float32")).drop("_tokens", "_tf", "_tfidf", "_unit")


@dataclass(frozen=True)
class BatchEncoder:
    """An encoder supplied by the caller.

    ``load`` runs once in each Python worker and returns the model: a function from an array
    of texts to a matrix with one row per text. ``name`` tells indexes of different
    encoders apart.
    """

    name: str
    load: Callable[[], Callable[[np.ndarray], np.ndarray]]
    batch_size: int = 64

    def __call__(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Adds ``text`` and ``embedding``; NULL text encodes as empty."""
        predict = predict_batch_udf(self.load, return_type=ArrayType(FloatType()), batch_size=self.batch_size)
        prepared = df.withColumn("text", F.coalesce(F.col(text_col), F.lit("")))
        return prepared.withColumn("embedding", predict("text"))
