"""Nearest neighbours of many query vectors by a block matrix join."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swellkit.llm.vectors import unit, usable

#: Rows of a block of queries and of candidates; two blocks meet in one task.
QUERY_BLOCK, CANDIDATE_BLOCK = 8192, 16384
#: Queries multiplied with a block of candidates at a time.
STRIPE = 128


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole numbers from -127 to 127, a scale for each row, and the length of what rounding lost."""
    scale = np.abs(vectors).max(axis=1, keepdims=True) / 127
    whole = np.rint(vectors / scale)
    return whole.astype(np.int8), scale[:, 0], np.linalg.norm(vectors - whole * scale, axis=1)


def _distinct(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row per id, in the order of ids; of different vectors under one id the smallest."""
    order = np.lexsort((*vectors.T[::-1], ids))
    ids, vectors = ids[order], vectors[order]
    first = np.append(True, ids[1:] != ids[:-1])
    return ids[first], vectors[first]


def tile_neighbours(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The k nearest candidates of each query within one pair of blocks.

    Products of the rounded vectors differ from the cosine by at most r |y| + |x'| s, with r
    and s the lengths that rounding took from x and y, and x' the rounded x. Only candidates
    whose upper bound reaches the k-th best lower bound are computed again in double precision.
    """
    query_ids, queries = _distinct(query_ids, queries)
    ids, vectors = _distinct(ids, vectors)
    queries, vectors = unit(queries), unit(vectors)
    whole_q, scale_q, lost_q = quantise(queries)
    whole, scale, lost = quantise(vectors)
    # Sums of up to 1000 products of bytes are exact in single precision.
    kind = np.float32 if vectors.shape[1] <= 1000 else np.float64
    turned = whole.T.astype(kind)
    rows = []
    for at in range(0, len(queries), STRIPE):
        part = slice(at, at + STRIPE)
        near = (whole_q[part].astype(kind) @ turned) * (scale_q[part, None] * scale)
        slack = lost_q[part, None] + (1 + lost_q[part, None]) * lost + 1e-9
        own = query_ids[part, None] == ids
        low = np.where(own, -np.inf, near - slack)
        kth = np.partition(low, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(low), -np.inf)
        q, c = np.nonzero((near + slack >= kth[:, None]) & ~own)
        score = np.einsum("ij,ij->i", queries[at + q], vectors[c])
        order = np.lexsort((ids[c], -score, q))
        q, c, score = q[order], c[order], score[order]
        best = np.arange(len(q)) - np.searchsorted(q, q) < k
        rows.append(pd.DataFrame({"query_id": query_ids[at + q[best]], "vec_id": ids[c[best]], "score": score[best]}))
    return pd.concat(rows)


def nearest_neighbours(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` candidates of the largest cosine for each query: query_id, ``rank`` from 1,
    vec_id and ``score``; equal scores by smaller vec_id. Both tables have vec_id and embedding.

    Each side falls into blocks by a hash of vec_id, and every pair of blocks is one task's
    work, so memory depends on the block sizes alone. Each gives at most k rows per query,
    which heaps of size k then merge.

    A query is not its own neighbour, and with fewer than k others it gets all. Vectors that
    are null, zero or hold null or non-finite components take no part, and vectors meet only
    those of their length. Rows that repeat an id count once. Empty tables give no rows.
    """
    shaped = [usable(t.select("vec_id", "embedding")).withColumn("width", F.size("embedding")) for t in (queries, candidates)]
    blocks = [max(1, -(-t.count() // size)) for t, size in zip(shaped, (QUERY_BLOCK, CANDIDATE_BLOCK))]
    own = [F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int") for n in blocks]
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in blocks]
    left = shaped[0].withColumns({"q": own[0], "c": every[1]})
    right = shaped[1].withColumns({"q": every[0], "c": own[1]})

    def tile(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if q.empty or c.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return tile_neighbours(q["vec_id"].to_numpy(), np.stack(q["embedding"]), c["vec_id"].to_numpy(), np.stack(c["embedding"]), k)

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        heaps: dict[int, list] = defaultdict(list)
        for frame in frames:
            for q, v, s in zip(frame["query_id"].tolist(), frame["vec_id"].tolist(), frame["score"].tolist()):
                heap = heaps[q]
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (s, -v))
        rows = [(q, i, -v, s) for q, heap in heaps.items() for i, (s, v) in enumerate(sorted(heap, reverse=True), 1)]
        yield pd.DataFrame(rows, columns=["query_id", "rank", "vec_id", "score"])

    key = ["width", "q", "c"]
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(tile, "query_id long, vec_id long, score double")
    return found.repartition("query_id").mapInPandas(merge, "query_id long, rank int, vec_id long, score double")
