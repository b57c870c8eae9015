"""Vector operators against brute force, with odd vectors among the rows."""

from __future__ import annotations

import numpy as np

from sparkpatterns.llm import similar_vectors, top_inner_products

ODD = [(900, None, 1), (901, [0.0] * 16, 1), (902, [None] + [1.0] * 15, 1), (903, [float("nan")] * 16, 1), (904, [], 1), (905, [1.0, 0.0], 1), (906, [1.0] * 16, None)]


def sample():
    pick = np.random.default_rng(4)
    centres = pick.normal(size=(12, 16))
    x = np.vstack([centres[k % 12] + pick.normal(size=16) * (0.12 if k % 5 else 2.0) for k in range(300)]).astype(np.float32)
    return np.vstack([x, x[:20]])  # some rows repeat


def test_similar_vectors_match_brute_force(spark):
    x = sample()
    rows = [(k, [float(v) for v in row], k % 2) for k, row in enumerate(x)]
    got = similar_vectors.similar_vectors(spark.createDataFrame(rows + ODD, "vec_id long, embedding array<float>, label int")).collect()
    found = {r.vec_id: r for r in got}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    near = (unit @ unit.T >= similar_vectors.COSINE) & (np.arange(len(x)) % 2 == np.arange(len(x))[:, None] % 2)
    np.fill_diagonal(near, False)
    assert len(got) == len(x) + len(ODD)
    links = sum(r.n_links for r in got)
    assert 0.97 * near.sum() <= links <= near.sum()
    assert all(found[i].n_links == 0 and found[i].kept for i, *_ in ODD)
    assert all(near[k].any() or (found[k].kept and not found[k].n_links) for k in range(len(x)))


def test_short_vectors_near_the_least_cosine_are_found(spark):
    pick = np.random.default_rng(9)
    one, other = pick.normal(size=(2, 300, 16))
    one /= np.linalg.norm(one, axis=1)[:, None]
    other -= (one * other).sum(axis=1)[:, None] * one
    other /= np.linalg.norm(other, axis=1)[:, None]
    x = np.vstack([one, 0.935 * one + np.sqrt(1 - 0.935**2) * other])
    rows = [(k, [float(v) for v in row], k % 300) for k, row in enumerate(x)]
    got = similar_vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert sum(r.n_links for r in got) >= 0.95 * len(x)


def test_top_inner_products_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_inner_products, "SHARD_ROWS", 100)
    monkeypatch.setattr(top_inner_products, "BLOCK_ROWS", 20)
    monkeypatch.setattr(top_inner_products, "LEAF", 8)
    x = np.floor(sample().astype(float) * 4).astype(int)
    points = spark.createDataFrame([(k, row.tolist()) for k, row in enumerate(x)] + [(999, [1, 2])], "vec_id long, v array<long>")
    queries = points.where("vec_id % 7 = 0 or vec_id = 999").withColumnRenamed("vec_id", "query_id")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_inner_products.top_inner_products(queries, points, 4).collect()}
    want = {}
    for q in range(0, len(x), 7):
        order = sorted((-int(x[q] @ x[k]), k) for k in range(len(x)) if k != q)[:4]
        want |= {(q, rank): (k, -s) for rank, (s, k) in enumerate(order, 1)}
    assert got == want
