"""Rejecting toxic texts with a chain of linear classifiers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swellkit.llm.words import batches, hash_words, lower_ascii, mix
from swellkit.session import cut_lineage

FOLDS = 3
#: Features of each model, the most telling ones of its training rows.
FEATURES = 256
#: Lengths in bytes of word beginnings that are features beside whole words, so inflected forms count together.
STEMS = (4, 5, 6)
TEXT_SIZE = 1 << 20
_ASCII = re.compile("[\\x00-\\x7f]+")
#: Words are runs of letters; bytes beyond ASCII count as letters.
TABLE = lower_ascii(bytes(b for b in range(128) if not chr(b).isalpha()))


def style(text: str) -> np.ndarray:
    """Features of a text's form: how much of it is marks or capitals, and how varied its words are."""
    size = max(1, len(text))
    marks = sum(map(text.count, "!$%&*#|"))
    capitals = sum(map(text.count, ascii_uppercase)) + (0 if text.isascii() else sum(map(str.isupper, _ASCII.sub("", text))))
    words = text.split()
    values = [
        int(np.ceil(np.log2(1 + 1000 * marks / size))),
        int(10 * capitals / size),
        int(10 * len(set(words)) / max(1, len(words))),
        min(12, size.bit_length()),
    ]
    return mix(np.array([1000 * i + v + 1 for i, v in enumerate(values)], np.uint64))


def text_features(texts: list[str]) -> Iterator[np.ndarray]:
    """The distinct features of each text."""
    for begin, end in batches(map(len, texts), TEXT_SIZE):
        words = hash_words(texts[begin:end], TABLE, STEMS)
        for i, text in enumerate(texts[begin:end]):
            part = slice(words.offsets[i], words.offsets[i + 1])
            yield np.unique(np.concatenate([words.hashes[part], *[p[part] for p in words.prefixes], style(text)]))


@dataclass
class Link:
    """One model of the chain: a weight for each of its features and each earlier category, and a constant."""

    features: np.ndarray
    weights: np.ndarray

    def __call__(self, present: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        x = np.column_stack([present, earlier, np.ones(len(present))])
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, penalty: float = 0.2, rounds: int = 15) -> np.ndarray:
    """Weights of a penalised logistic regression by Newton's method; the last column is the constant."""
    keep = np.append(np.full(x.shape[1] - 1, penalty), 1e-3)
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(keep), x.T @ (y - p) - keep * weights)
        weights += np.clip(step, -4, 4)
    return weights


def telling(counts: np.ndarray, positive: np.ndarray, n: int, n_positive: int) -> np.ndarray:
    """How far each feature's share among positive rows is from its share among all, in
    standard deviations; 0 where under three rows have it."""
    share = counts / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12) * n_positive * max(n - n_positive, 0) / max(n, 1) + 1e-9)
    return np.where(counts >= 3, np.abs(positive - share * n_positive) / spread, 0)


def learn_chain(documents: DataFrame, labels: DataFrame, categories: list[str], sample: int = 10_000) -> list[Link]:
    """Fit one model per category, in order, on the ``sample`` labelled documents that come
    first in a hash order.

    Each later model also sees the probabilities of the earlier categories. For training rows
    these come from models of the other folds, features included, so they are as unsure as
    they will be on new texts. Features are counted in parallel; the driver gets those seen in
    three documents or more with a telling count, and the sample's hits of the chosen ones.
    """
    known = labels.dropna(subset=categories).groupBy("doc_id").agg(*[F.max(F.col(c).cast("int")).alias(c) for c in categories])
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = cut_lineage(
        documents.select("doc_id", "text").join(known, "doc_id")
        .withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(FOLDS)).cast("int")).repartition("doc_id")
    )
    cells = [f"{kind}{fold}" for kind in ("n", *categories) for fold in range(FOLDS)]

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = list(text_features([t or "" for t in frame["text"]]))
            code = frame["fold"].to_numpy() + FOLDS * sum((frame[c].to_numpy() > 0).astype(int) << i for i, c in enumerate(categories))
            keys = np.stack([np.concatenate(found), np.repeat(code, list(map(len, found))).astype(np.uint64)])
            order = np.lexsort(keys)
            keys = keys[:, order]
            first = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
            yield pd.DataFrame({"feature": keys[0, first].view(np.int64), "code": keys[1, first].astype(int), "n": np.diff(np.append(first, keys.shape[1]))})

    fold = F.col("code") % FOLDS
    labelled = {"n": F.lit(True)} | {c: F.floor(F.col("code") / F.lit(FOLDS * 2**i)) % 2 == 1 for i, c in enumerate(categories)}
    sums = [F.sum(F.when((fold == int(cell[-1])) & labelled[cell[:-1]], F.col("n")).otherwise(0)).alias(cell) for cell in cells]
    total = np.zeros((1 + len(categories), FOLDS), np.int64)
    for row in rows.groupBy("fold").agg(F.count(F.lit(1)), *[F.count_if(F.col(c) > 0) for c in categories]).collect():
        total[:, row[0]] = row[1:]
    counted = rows.mapInPandas(count, "feature long, code int, n long").groupBy("feature").agg(*sums)
    # A feature may matter to some model when, over all rows, its share among a category's rows is unusual.
    all_n, n = sum(F.col(f"n{k}") for k in range(FOLDS)), int(total[0].sum())
    unusual = F.lit(False)
    for i, c in enumerate(categories, 1):
        positive = int(total[i].sum())
        share = all_n / F.lit(max(n, 1))
        gap = F.abs(sum(F.col(f"{c}{k}") for k in range(FOLDS)) - share * positive)
        unusual |= gap > 3 * F.sqrt(share * (1 - share) * positive * (n - positive) / max(n, 1) + 1e-9)
    table = counted.where((all_n >= 3) & unusual).orderBy("feature").toPandas()
    features, table = table["feature"].to_numpy().view(np.uint64), table[cells].to_numpy(np.int64).reshape(len(table), 1 + len(categories), FOLDS)

    def chosen(category: int, left_out: int | None) -> np.ndarray:
        use = [k for k in range(FOLDS) if k != left_out]
        score = telling(table[:, 0, use].sum(axis=1), table[:, category, use].sum(axis=1), total[0, use].sum(), total[category, use].sum())
        best = np.lexsort((features, -score))[:FEATURES]
        return np.sort(features[best[score[best] > 3]])

    picks = {(i, k): chosen(i, k) for i in range(1, len(categories) + 1) for k in [*range(FOLDS), None]}
    union = np.unique(np.concatenate(list(picks.values())))

    def hits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [np.flatnonzero(np.isin(union, f)) for f in text_features([t or "" for t in frame["text"]])]
            yield frame.drop(columns=["text"]).assign(hits=found)

    names = ["doc_id", *categories, "fold"]
    data = rows.mapInPandas(hits, "doc_id long, " + ", ".join(f"{c} int" for c in categories) + ", fold int, hits array<int>").toPandas().sort_values(names)
    present = np.zeros((len(data), len(union)), bool)
    for i, h in enumerate(data["hits"]):
        present[i, h] = True
    folds, earlier, chain = data["fold"].to_numpy(), np.zeros((len(data), 0)), []
    for i, c in enumerate(categories, 1):
        y, out = (data[c].to_numpy() > 0).astype(float), np.zeros(len(data))
        for k in [*range(FOLDS), None]:
            train = folds != k if k is not None else np.ones(len(data), bool)
            columns = np.searchsorted(union, picks[i, k])
            x = np.column_stack([present[:, columns], earlier, np.ones(len(data))]).astype(float)
            link = Link(picks[i, k], fit(x[train], y[train]) if train.any() else np.append(np.zeros(x.shape[1] - 1), -30.0))
            if k is None:
                chain.append(link)
            else:
                out[folds == k] = link(present[np.ix_(folds == k, columns)], earlier[folds == k])
        earlier = np.column_stack([earlier, out])
    return chain


def predict(texts: list[str], chain: list[Link]) -> np.ndarray:
    """The probability of each category for each text."""
    union = np.unique(np.concatenate([link.features for link in chain]))
    maybe = np.zeros(1 << 16, bool)
    maybe[(union & np.uint64(0xFFFF)).astype(int)] = True
    present = np.zeros((len(texts), len(union) + 1), bool)

    def mark(rows: np.ndarray, found: np.ndarray) -> None:
        some = maybe[(found & np.uint64(0xFFFF)).astype(np.int64)]
        rows, found = rows[some], found[some]
        at = np.searchsorted(union, found)
        same = union[np.minimum(at, len(union) - 1)] == found
        present[rows[same], at[same]] = True

    if len(union):
        for begin, end in batches(map(len, texts), TEXT_SIZE):
            words = hash_words(texts[begin:end], TABLE, STEMS)
            for found in (words.hashes, *words.prefixes):
                mark(words.rows + begin, found)
            for i in range(begin, end):
                mark(np.full(4, i), style(texts[i]))
    earlier = np.zeros((len(texts), 0))
    for link in chain:
        earlier = np.column_stack([earlier, link(present[:, np.searchsorted(union, link.features)], earlier)])
    return earlier


def score_toxicity(documents: DataFrame, labels: DataFrame, categories: tuple[str, ...] = ("junk", "toxic"), sample: int = 10_000) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): doc_id, the probability ``p_`` of each
    category, and ``rejected``, whether the last one is more likely than not.

    ``labels`` has doc_id and a 0/1 column for each category; rows with a null there teach
    nothing, and the larger label of a repeated doc_id counts. Null and empty texts have no
    words and are judged by the rest. Without labels nothing is rejected. Repeated rows come
    back as often as given; an empty table gives no rows.
    """
    chain = learn_chain(documents, labels, list(categories), sample)

    def run(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            p = predict([t or "" for t in frame.column("text").to_pylist()], chain)
            columns = [frame.column("doc_id"), *map(pa.array, p.T), pa.array(p[:, -1] > 0.5)]
            yield pa.record_batch(columns, ["doc_id", *[f"p_{c}" for c in categories], "rejected"])

    schema = "doc_id long, " + ", ".join(f"p_{c} double" for c in categories) + ", rejected boolean"
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def without_toxic(documents: DataFrame, labels: DataFrame, categories: tuple[str, ...] = ("junk", "toxic"), sample: int = 10_000) -> DataFrame:
    """The rows of ``documents`` that the chain does not reject, unchanged."""
    chain = learn_chain(documents, labels, list(categories), sample)

    def run(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            yield frame.filter(pa.array(predict([t or "" for t in frame.column("text").to_pylist()], chain)[:, -1] <= 0.5))

    return documents.mapInArrow(run, documents.schema)
