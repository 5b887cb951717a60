"""Vector operators against all pairs, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np

from swellkit.llm.near_vectors import near_vectors
from swellkit.llm.nearest import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"


def made_up_vectors(n: int):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(n, 32)).astype(np.float32)
    for i in range(0, n, 3):  # near copies
        x[i] = x[draw.integers(0, n)] + draw.normal(size=32) * 0.1
    x[5], x[7] = x[4], x[4] * 2
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate(x)]
    odd = [(n, None, 0), (n + 1, [0.0] * 32, 0), (n + 2, [float("nan")] * 32, 0), (n + 3, [None] * 32, 1), (n + 4, [1.0, 2.0], 1), (n + 5, x[4].tolist(), None), (n + 6, [], 0)]
    return rows, odd, x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]


def test_nearest_neighbours_match_all_pairs(spark):
    rows, odd, x = made_up_vectors(400)
    df = spark.createDataFrame([*rows, *odd[:5], rows[3]], SCHEMA)
    got = nearest_neighbours(df.where("vec_id % 20 = 0"), df, k=5).toPandas()
    scores = x @ x.T
    for q in range(0, 400, 20):
        s = scores[q].copy()
        s[q] = -2
        mine = got[got.query_id == q].sort_values("rank")
        assert mine["rank"].tolist() == [1, 2, 3, 4, 5]
        assert np.allclose(mine.score, np.sort(s)[::-1][:5], atol=1e-12)
        assert np.allclose(s[mine.vec_id], mine.score, atol=1e-12)
    few = nearest_neighbours(df.where("vec_id = 0"), df.where("vec_id < 3"), k=5)
    assert few.count() == 2
    assert nearest_neighbours(df.limit(0), df).count() == 0


def test_near_vectors_match_all_pairs(spark):
    rows, odd, x = made_up_vectors(600)
    got = near_vectors(spark.createDataFrame([*rows, *odd], SCHEMA)).toPandas().set_index("vec_id").sort_index()
    parity = np.arange(600) % 2
    linked = (x @ x.T >= 0.93) & (parity[:, None] == parity)
    np.fill_diagonal(linked, False)
    low = np.arange(600)
    while ((new := np.minimum(low, np.where(linked, low, 10**6).min(axis=1))) != low).any():
        low = new
    assert linked.sum() > 100
    assert got.n_links.iloc[:600].sum() >= 0.99 * linked.sum()
    assert (got.n_links.iloc[:600] <= linked.sum(axis=1)).all()
    assert (got.component_id.iloc[:600] == low).mean() > 0.99
    alone = got.loc[[i for i, *_ in odd]]
    assert (alone.n_links == 0).all() and alone.kept.all()
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
