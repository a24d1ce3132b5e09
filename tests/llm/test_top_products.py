"""Top-k search against products of all pairs."""

import math

import numpy as np
import pytest

from serieslake.llm import top_products as module
from serieslake.llm.top_products import Best, Segmented, nearest_embeddings, top_products


def plain(vectors, queries, k=20, scale=64):
    """Rows of (query, rank, vec, score) from lists of (id, components)."""

    def usable(rows):
        return [(i, [math.floor(scale * x) for x in v]) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]

    candidates, rows = usable(vectors), []
    for query, q in usable(queries):
        scored = sorted((-sum(a * b for a, b in zip(q, v, strict=True)), i) for i, v in candidates if i != query and len(v) == len(q))
        rows += [(query, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)]
    return sorted(rows)


def test_equals_all_products(spark, sf0001, odd):
    for folder in (sf0001, odd):
        rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
        got = nearest_embeddings(spark, folder)
        assert got.columns == ["query_id", "rank", "vec_id", "score"]
        assert sorted(map(tuple, got.collect())) == plain(rows, [r for r in rows if r[0] is not None and r[0] % 20 == 0])


def test_odd_vectors_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(module, "QUERY_BLOCK", 7)
    monkeypatch.setattr(module, "CANDIDATE_BLOCK", 9)
    monkeypatch.setattr(module, "STRIPE_BLOCKS", 2)
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=5).round(1).tolist()) for i in range(150)]
    rows += [(200 + i, [0.5] * 5) for i in range(30)] + [(300, [1.0, 2.0]), (301, [3.0, -1.0]), (302, [0.0] * 5), (303, [2.0**25] * 5)]
    rows += [(400, None), (401, []), (402, [1.0, None, 1.0, 1.0, 1.0]), (403, [math.nan] * 5), (404, [math.inf] + [0.0] * 4), (None, [1.0] * 5)]
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, score string")
    got = top_products(frame, frame.where("vec_id % 3 = 0 or vec_id is null"), k=4)
    assert sorted(map(tuple, got.collect())) == plain(rows, [r for r in rows if r[0] is None or r[0] % 3 == 0], k=4)
    assert top_products(frame, frame.where("false")).count() == 0 and top_products(frame.where("false"), frame).count() == 0


@pytest.mark.parametrize("components", [3, 64, 100])
def test_statistics_bound_the_products_and_prune(components):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, components)).cumsum(axis=1)
    vectors = np.floor(20 * (centres[rng.integers(0, 40, 4000)] + rng.normal(size=(4000, components)) / 4)).astype(np.int64)
    block, queries = Segmented(np.arange(4000), vectors), Segmented(np.arange(100), vectors[:100])
    products = vectors[:100] @ vectors.T
    for own, others in zip(queries.statistics, block.statistics, strict=True):
        assert (own @ others.T >= products - 1e-3).all()
    best = Best(queries, 5)
    best.meet(block)
    np.fill_diagonal(products, products.min() - 1)
    assert np.array_equal(best.scores.reshape(100, 5), -np.sort(-products, axis=1)[:, :5])
