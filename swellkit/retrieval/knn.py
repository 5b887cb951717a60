"""Exact k-nearest-neighbour join by Euclidean distance, without a cross product.

Candidates are grouped into cells around pivots, each going to its nearest one. The pivots are
candidates themselves, chosen by a hash of their id, and their number grows with the data, so
cells keep their size. The search takes two rounds:

* each query first searches the cell it lies in, which gives a radius that holds k candidates;
* it then visits only the cells that can reach into this radius. A candidate's distance is at
  least the pivot's distance less the cell's radius, and at least half of what the pivot is
  farther away than the nearest one (triangle inequality).

Every candidate that can be among the k nearest is examined, hence the result equals a
brute-force search, ties broken by candidate id. On clustered vectors only nearby cells meet;
on vectors spread uniformly in many dimensions little can be pruned and the work approaches all
pairs, as for any exact method. Of equal candidates only those with the smallest ids take part.

Neighbouring cell numbers form regions. A query goes to a region once, with the cells that it
visits there, and both sides of a region are cut into blocks. There are about eight blocks a side
until a block reaches its largest size, so up to then every vector is sent a fixed number of times
however many there are, and no task receives more than a pair of blocks.
"""

from __future__ import annotations

import sys
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType
from pyspark.sql.window import Window

from swellkit.session import cut_lineage
from swellkit.sources.tables import bounded_broadcast

EPS = 1e-9
PAIR_SCHEMA = "query_id bigint, cand_id bigint, distance double"
RESULT_SCHEMA = "query_id bigint, neighbour_rank int, neighbour_id bigint, distance double"
#: Rows whose distances to all pivots are held at a time, and the most memory for the pivots.
PIVOT_CHUNK = 256
PIVOT_BYTES = 64 << 20
#: Blocks on each side of the search, as long as each has these many vectors at least and numbers at most.
BLOCKS = 8
LEAST_BLOCK = 2048
BLOCK_NUMBERS = 1 << 24
#: Queries and candidates whose distances are held at a time.
QUERY_CHUNK, CAND_CHUNK = 1024, 4096

# Ship this module's functions with the task, so Python workers need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def clean_vectors(df: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    """(id, vec, dim) for rows whose vector and elements are all present. Single precision stays as
    it is, for its size; any other numbers become doubles."""
    v = F.col(vec_col)
    single = df.select(v).schema[0].dataType == ArrayType(FloatType())
    ok = v.isNotNull() & ~F.exists(v, lambda x: x.isNull())
    return df.filter(ok).select(
        F.col(id_col).alias("id"),
        (v if single else F.transform(v, lambda x: x.cast("double"))).alias("vec"),
        F.size(v).alias("dim"),
    )


def _distances(vectors: pd.Series, pivots: np.ndarray):
    """Distances of the vectors to all pivots, some rows at a time, and how far rounding in the
    matrix product can shift them."""
    p2 = np.square(pivots).sum(axis=1)
    for start in range(0, len(vectors), PIVOT_CHUNK):
        block = np.stack(vectors.iloc[start:start + PIVOT_CHUNK].to_numpy()).astype(np.float64)
        b2 = np.square(block).sum(axis=1)[:, None]
        yield start, np.sqrt(np.maximum(b2 + p2 - 2 * block @ pivots.T, 0.0)), EPS + 1e-6 * np.sqrt(b2 + p2.max())


def _nearest_pivot(pivots):
    """For each vector, its nearest pivot (``cell``) and the distance to it."""

    @F.pandas_udf("cell int, to_pivot double")
    def nearest(vectors: pd.Series) -> pd.DataFrame:
        cells, near = [], []
        for _, d, _ in _distances(vectors, pivots.value):
            cells.append(d.argmin(axis=1))
            near.append(d.min(axis=1))
        return pd.DataFrame({"cell": np.concatenate(cells or [[]]).astype("int32"), "to_pivot": np.concatenate(near or [[]])})

    return nearest


def _reachable_cells(pivots, radii):
    """For each vector, the cells that can hold a candidate within its radius, apart from the
    one it lies in. ``radii`` has the radius of each cell, below 0 for empty ones."""

    @F.pandas_udf("array<int>")
    def reachable(vectors: pd.Series, theta: pd.Series, cell: pd.Series) -> pd.Series:
        out = []
        for start, d, slack in _distances(vectors, pivots.value):
            t = theta.to_numpy()[start:start + len(d), None]
            own = cell.to_numpy()[start:start + len(d)]
            reach = (d - radii.value <= t + slack) & (d - d.min(axis=1, keepdims=True) <= 2 * t + slack) | ~np.isfinite(d)
            reach &= radii.value >= 0
            reach[np.arange(len(d)), own] = False
            out.extend(np.nonzero(row)[0].astype("int32") for row in reach)
        return pd.Series(out, dtype=object)

    return reachable


def _block_top_k(k: int, exclude_self: bool):
    """Per pair of blocks, each query's k nearest candidates (distance, then candidate id) within
    its cells and its radius ``theta``.

    A matrix product gives all distances up to rounding; those that can be among the k nearest
    are computed exactly from the vectors' differences.
    """

    def run(queries: pd.DataFrame, cands: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or cands.empty:
            return pd.DataFrame({"query_id": np.array([], "int64"), "cand_id": np.array([], "int64"), "distance": np.array([], "float64")})
        cands = cands.sort_values("cell")
        c, q = np.stack(cands["cand_vec"].to_numpy()), np.stack(queries["q_vec"].to_numpy())
        cid, qid, cell = cands["cand_id"].to_numpy(), queries["query_id"].to_numpy(), cands["cell"].to_numpy()
        visited = np.concatenate(queries["cells"].to_numpy())
        visitor = np.repeat(np.arange(len(q)), queries["cells"].map(len))
        # No candidate beyond this squared distance is among the k nearest.
        limit = np.square(queries["theta"].to_numpy()) * (1 + 1e-12)
        found = []

        def compare(rows: np.ndarray, cols: slice) -> None:
            some_q, some_c = q[rows].astype(np.float64), c[cols].astype(np.float64)
            q2, c2 = np.square(some_q).sum(axis=1), np.square(some_c).sum(axis=1)
            rough = q2[:, None] + c2 - 2 * some_q @ some_c.T
            rough[~np.isfinite(rough)] = np.inf
            if exclude_self and np.isin(qid[rows], cid[cols]).any():
                rough[qid[rows][:, None] == cid[cols]] = np.inf
            rounding = 8 * (c.shape[1] + 4) * np.finfo(float).eps * (q2 + c2.max())
            crowded = np.flatnonzero(np.count_nonzero(rough <= (limit[rows] + rounding)[:, None], axis=1) > k)
            last = np.partition(rough[crowded], k - 1, axis=1)[:, k - 1] + rounding[crowded] if len(crowded) else np.zeros(0)
            limit[rows[crowded]] = np.fmin(limit[rows[crowded]], last)
            row, col = np.nonzero(rough <= (limit[rows] + rounding)[:, None])
            distance = np.sqrt(np.square(some_q[row] - some_c[col]).sum(axis=1))
            row, col = rows[row], col + cols.start
            usable = ~np.isnan(distance) & ~(exclude_self & (qid[row] == cid[col]))
            found.append((row[usable], col[usable], distance[usable]))

        for this in np.unique(cell):
            first, end = np.searchsorted(cell, [this, this + 1])
            rows = visitor[visited == this]
            for start in range(0, len(rows), QUERY_CHUNK):
                for low in range(first, end, CAND_CHUNK):
                    compare(rows[start:start + QUERY_CHUNK], slice(low, min(low + CAND_CHUNK, end)))
        row, col, distance = (np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        order = np.lexsort((cid[col], distance, row))
        row, col, distance = row[order], col[order], distance[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        return pd.DataFrame({"query_id": qid[row[best]], "cand_id": cid[col[best]], "distance": distance[best]})

    return run


def _block_rows(rows: int, dim: int) -> int:
    return max(1, min(max(rows // BLOCKS, LEAST_BLOCK), BLOCK_NUMBERS // max(dim, 1)))


def _search(visits: DataFrame, located: DataFrame, k: int, exclude_self: bool, q_rows: int, c_rows: int, region_cells: int) -> DataFrame:
    """The k nearest candidates of each query (query_id, q_vec) within each of its ``cells`` and
    within its distance ``theta``.

    The queries and the candidates of a region of ``region_cells`` cells are cut into blocks of
    about ``q_rows`` and ``c_rows`` rows; each query block meets each candidate block once.
    """
    def region(cell: Column) -> Column:
        return F.floor(cell / region_cells).cast("int")

    def blocks(regions: DataFrame, rows: int, name: str) -> DataFrame:
        return regions.groupBy("region").agg(F.greatest(F.round(F.count(F.lit(1)) / rows), F.lit(1)).cast("long").alias(name))

    located = located.withColumn("region", region(F.col("cell")))
    visits = visits.select("*", F.explode(F.array_distinct(F.transform("cells", region))).alias("region"))
    sizes = blocks(located, c_rows, "_cb").join(blocks(visits, q_rows, "_qb"), "region")
    sizes = bounded_broadcast(cut_lineage(sizes))
    zero = F.lit(0).cast("long")
    q_side = visits.join(sizes, "region").select(
        "region", F.pmod(F.xxhash64("query_id"), "_qb").alias("qblock"), F.explode(F.sequence(zero, F.col("_cb") - 1)).alias("cblock"),
        "query_id", "q_vec", "theta", F.filter("cells", lambda c: region(c) == F.col("region")).alias("cells"))
    c_side = located.join(sizes, "region").select(
        "region", F.explode(F.sequence(zero, F.col("_qb") - 1)).alias("qblock"), F.pmod(F.xxhash64("cand_id"), "_cb").alias("cblock"),
        "cand_id", "cand_vec", "cell")
    keys = ["region", "cblock", "qblock"]
    return q_side.groupBy(*keys).cogroup(c_side.groupBy(*keys)).applyInPandas(_block_top_k(k, exclude_self), PAIR_SCHEMA)


def _ranked(pairs: DataFrame, k: int) -> DataFrame:
    by_distance = Window.partitionBy("query_id").orderBy("distance", "cand_id")
    return pairs.withColumn("neighbour_rank", F.row_number().over(by_distance)).where(F.col("neighbour_rank") <= k)


def _knn_same_dim(queries: DataFrame, cands: DataFrame, dim: int, k: int, exclude_self: bool, cell_rows: int, block_rows: int | None) -> DataFrame:
    spark = cands.sparkSession
    # Of equal vectors, those with the smallest ids come first for every query.
    copies = F.dense_rank().over(Window.partitionBy("vec").orderBy("id"))
    cands = cut_lineage(cands.withColumn("_copy", copies).where(F.col("_copy") <= k + int(exclude_self)).drop("_copy"))
    n = cands.count()
    wanted = min(n // cell_rows + 1, max(1, PIVOT_BYTES // (8 * max(dim, 1))))
    finite = cands.where(~F.exists("vec", lambda x: F.isnan(x) | (F.abs(x) == float("inf"))))
    chosen = finite.orderBy(F.xxhash64("id"), "id").limit(wanted).select("vec").collect()
    points = np.array([r["vec"] for r in chosen] or [[0.0] * dim], dtype=np.float64)
    pivots = spark.sparkContext.broadcast(points)
    near = _nearest_pivot(pivots)
    located = cut_lineage(cands.select(F.col("id").alias("cand_id"), F.col("vec").alias("cand_vec"), near("vec").alias("_near")).select("cand_id", "cand_vec", "_near.*"))
    # One row per pivot at most.
    radii = np.full(len(points), -1.0)
    for r in located.groupBy("cell").agg(F.max("to_pivot").alias("radius")).collect():
        radii[r["cell"]] = np.inf if r["radius"] is None or not np.isfinite(r["radius"]) else r["radius"]

    asked = cut_lineage(queries.select(F.col("id").alias("query_id"), F.col("vec").alias("q_vec"), near("vec")["cell"].alias("cell")))
    q_rows, c_rows = block_rows or _block_rows(asked.count(), dim), block_rows or _block_rows(n, dim)
    blocks = q_rows, c_rows, max(1, c_rows * len(points) // max(n, 1))
    own = asked.withColumns({"cells": F.array("cell"), "theta": F.lit(float("inf"))})
    first = cut_lineage(_ranked(_search(own, located, k, exclude_self, *blocks), k))
    if len(points) == 1:
        return first
    theta = first.where(F.col("neighbour_rank") == k).select("query_id", F.col("distance").alias("theta"))
    reachable = _reachable_cells(pivots, spark.sparkContext.broadcast(radii))
    bounded = asked.join(theta, "query_id", "left").withColumn("theta", F.coalesce("theta", F.lit(float("inf"))))
    visits = cut_lineage(bounded.select("query_id", "q_vec", "theta", reachable("q_vec", "theta", "cell").alias("cells")))
    second = _search(visits, located, k, exclude_self, *blocks)
    return _ranked(first.drop("neighbour_rank").unionByName(second), k)


def knn_join(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 3,
    exclude_self: bool = False,
    query_id: str = "id",
    query_vec: str = "vec",
    cand_id: str = "id",
    cand_vec: str = "vec",
    cell_rows: int = 4096,
    block_rows: int | None = None,
) -> DataFrame:
    """The ``k`` nearest candidates of every query: (query_id, neighbour_rank,
    neighbour_id, distance). Vectors of different lengths are never compared;
    vectors with NULL elements are ignored."""
    q = clean_vectors(queries, query_id, query_vec)
    c = clean_vectors(candidates, cand_id, cand_vec)
    dims = sorted(r["dim"] for r in c.select("dim").distinct().collect())
    parts = [_knn_same_dim(q.filter(F.col("dim") == d), c.filter(F.col("dim") == d), d, k, exclude_self, cell_rows, block_rows) for d in dims]
    if not parts:
        return queries.sparkSession.createDataFrame([], RESULT_SCHEMA)
    return reduce(DataFrame.unionByName, parts).select(
        "query_id", F.col("neighbour_rank").cast("int").alias("neighbour_rank"), F.col("cand_id").alias("neighbour_id"), "distance")
