"""Near-duplicate vectors by learned binary codes and multi-index Hamming tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swellkit.llm.components import connected_components
from swellkit.llm.vectors import unit, usable
from swellkit.session import cut_lineage

#: Bits of a code, in chunks of 8; a table holds the vectors that agree in a pair of chunks.
BITS = 64
PAIRS = list(combinations(range(BITS // 8), 2))
#: Independent codes; each has its own tables.
CODES = 2
#: Vectors of a table's entry that are compared at a time.
BLOCK = 512


def learn_rotation(sample: np.ndarray, seed: int, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """A projection to ``BITS`` values and the thresholds that turn them into bits.

    Iterative quantisation: starting from the main directions of the sample in a random
    rotation, take the signs as the code, then turn the rotation so that the values come
    nearest to their signs. Medians as thresholds keep each bit balanced. Vectors shorter
    than the code are filled up with zeros.
    """
    width = sample.shape[1]
    spread = np.cov(sample, rowvar=False).reshape(width, width) if len(sample) > 1 else np.eye(width)
    directions = np.zeros((width, BITS))
    directions[:, : min(width, BITS)] = np.linalg.eigh(spread)[1][:, ::-1][:, :BITS]
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(BITS, BITS)))[0]
    flat = (sample - sample.mean(axis=0)) @ directions
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(flat @ turn >= 0, 1.0, -1.0).T @ flat)
        turn = (left @ right).T
    return directions @ turn, np.median(sample @ directions @ turn, axis=0)


def encode(vectors: np.ndarray, rotations: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The code bytes of unit vectors."""
    return np.concatenate([np.packbits(vectors @ turn >= middle, axis=1) for turn, middle in rotations], axis=1)


def rotations_for(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    return [learn_rotation(vectors, seed) for seed in range(CODES)]


def first_table(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The number of the first table in which codes agree, for all pairs of rows of x and y."""
    table = np.full((len(x), len(y)), CODES * len(PAIRS))
    chunks = BITS // 8
    for code in reversed(range(CODES)):
        same = [x[:, None, code * chunks + i] == y[None, :, code * chunks + i] for i in range(chunks)]
        for i, (a, b) in reversed(list(enumerate(PAIRS))):
            table[same[a] & same[b]] = code * len(PAIRS) + i
    return table


def link_block(ids: np.ndarray, weights: np.ndarray, parts: np.ndarray, codes: np.ndarray, vectors: np.ndarray, table: int, tile: tuple[int, int], cosine: float):
    """Links among the vectors of one table entry: for each linked vector the weight of its
    partners and the smallest id that it reaches here. Pairs that met in an earlier table don't
    count again."""
    x, y = np.flatnonzero(parts == tile[0]), np.flatnonzero(parts == tile[1])
    linked = np.einsum("ik,jk->ij", vectors[x], vectors[y]) >= cosine if len(x) * len(y) < 64 else vectors[x] @ vectors[y].T >= cosine
    if tile[0] == tile[1]:
        np.fill_diagonal(linked, False)
    if not linked.any():
        return None
    linked &= first_table(codes[x], codes[y]) == table
    if tile[0] == tile[1]:
        counts = np.zeros(len(ids), np.int64)
        counts[x] = linked @ weights[y]
    else:
        counts = np.zeros(len(ids), np.int64)
        counts[x] = linked @ weights[y]
        counts[y] += linked.T @ weights[x]
    low = ids.copy()
    while True:
        reach = np.where(linked, low[y][None], np.iinfo(np.int64).max)
        new = low.copy()
        new[x] = np.minimum(new[x], reach.min(axis=1, initial=np.iinfo(np.int64).max))
        back = np.where(linked, new[x][:, None], np.iinfo(np.int64).max)
        new[y] = np.minimum(new[y], back.min(axis=0, initial=np.iinfo(np.int64).max))
        if (new == low).all():
            break
        low = new
    some = counts > 0
    return ids[some], counts[some], low[some]


def near_vectors(rows: DataFrame, cosine: float = 0.93, sample: int = 8192) -> DataFrame:
    """One row per row of ``rows`` (vec_id, embedding, label): vec_id, ``n_links`` (other vectors
    of the same label with at least this cosine), ``component_id`` (smallest vec_id reachable over
    links) and ``kept``.

    The codes are learned on the ``sample`` vectors that come first in a hash order, one for
    each length of vector; every vector is coded whole. Vectors of one label that agree in two of a code's eight chunks meet in a
    table entry and are compared in double precision. Entries are compared in blocks that
    return counts and components, never pairs, so a large group of near copies costs no more
    rows than its vectors. Equal vectors are compared once and weigh as many as they are.

    Vectors that are null, zero or hold null or non-finite components link with nothing, and so
    do rows without a label and vectors of different lengths. Rows that repeat an id are one
    node of the graph. An empty table gives no rows.
    """
    table = rows.select("vec_id", "label", "embedding")
    usable_rows = usable(table.where(F.col("label").isNotNull()))
    fit = usable_rows.select("embedding").distinct().orderBy(F.xxhash64("embedding")).limit(sample).toPandas()["embedding"]
    nothing = table.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if fit.empty:
        return nothing
    rotations = {width: rotations_for(unit(np.stack(part))) for width, part in fit.groupby(fit.map(len))}
    tables = CODES * len(PAIRS)

    same = usable_rows.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.countDistinct("vec_id").alias("weight"))

    def code(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for width, part in frame.groupby(frame["embedding"].map(len)):
                vectors = unit(np.stack(part["embedding"]))
                if width not in rotations:  # too rare for the sample: a random rotation, the same in every task
                    rotations[width] = rotations_for(np.zeros((1, width)))
                codes = encode(vectors, rotations[width])
                keys = [codes[:, c * 8 + a].astype(np.int64) << 8 | codes[:, c * 8 + b] for c in range(CODES) for a, b in PAIRS]
                yield pd.DataFrame({
                    "id": part["id"].to_numpy(), "label": part["label"].to_numpy(), "width": vectors.shape[1], "weight": part["weight"].to_numpy(),
                    "data": [c.tobytes() + v.tobytes() for c, v in zip(codes, vectors)], "entries": list(np.stack(keys, axis=1)),
                })

    schema = "id long, label long, width int, weight long, data binary, entries array<long>"
    coded = cut_lineage(same.select("id", F.col("label").cast("long"), "weight", "embedding").mapInPandas(code, schema))
    entry = ["label", "width", "table", "entry"]
    entries = coded.select("id", "label", "width", F.posexplode("entries").alias("table", "entry"))
    sizes = entries.groupBy(*entry).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = entries.join(sizes, entry).withColumn("parts", F.ceil(F.col("n") / BLOCK).cast("int"))
    members = members.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    others = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.struct(F.least(p, "part").alias("x"), F.greatest(p, "part").alias("y")))
    tiles = members.withColumn("tile", F.explode(others)).join(coded.select("id", "label", "width", "weight", "data"), ["id", "label", "width"])
    grouped = tiles.groupBy(*entry, "tile").agg(*[F.collect_list(c).alias(c) for c in ("id", "weight", "part", "data")])

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for row in frame.itertuples():
                data = np.frombuffer(b"".join(row.data), np.uint8).reshape(len(row.id), -1)
                codes, vectors = data[:, : CODES * 8], np.ascontiguousarray(data[:, CODES * 8 :]).view(np.float64)
                links = link_block(np.array(row.id), np.array(row.weight), np.array(row.part), codes, vectors, row.table, (row.x, row.y), cosine)
                if links:
                    found.append(np.stack(links))
            if found:
                yield pd.DataFrame(np.concatenate(found, axis=1).T, columns=["id", "links", "low"])

    linked = cut_lineage(grouped.select("table", "tile.x", "tile.y", "id", "weight", "part", "data").mapInPandas(link, "id long, links long, low long"))
    counts = linked.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    alike = usable_rows.join(same, ["label", "embedding"]).select("vec_id", F.col("id").alias("first"), "weight").distinct()
    nodes = connected_components(linked.select(F.col("id").alias("a"), F.col("low").alias("b")).union(alike.select("vec_id", "first")))
    per_row = alike.join(counts, "first", "left").groupBy("vec_id").agg(F.sum(F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"))
    component = F.coalesce("component", "vec_id")
    return (
        table.select("vec_id").join(per_row, "vec_id", "left").join(nodes.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
    )
