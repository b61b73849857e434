"""Nearest vectors against a comparison with every vector."""

import numpy as np
from pyspark.sql import functions as F

from cronica.llm import jobs, neighbours

SCHEMA = "vec_id long, embedding array<float>, score string, rank string"


def plain(vectors, asked, k):
    """Result rows by comparing every two vectors that take part."""
    fit = [(i, np.array(v, np.float32).astype(float)) for i, v in vectors if v and None not in v and np.isfinite(v).all() and any(v)]
    result = {}
    for i, v in fit:
        if asked(i):
            near = sorted((-(w * v).sum(), j) for j, w in fit if j != i and len(w) == len(v))[:k]
            result[i] = [(j, -s) for s, j in near]
    return result


def results(rows):
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(found[r.query_id])
    return found


def test_odd_vectors_and_copies(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(200)] + [(i, [1.0] * 8) for i in range(200, 260)]
    rows += [(300, None), (301, []), (302, [0.0] * 8), (303, [1.0, None] * 4), (304, [float("nan")] * 8), (305, [float("inf")] * 8),
             (310, [1.0, 2.0]), (320, [3.0, 1.0]), (330, [5.0])]
    table = spark.createDataFrame([(*r, "s", "r") for r in rows], SCHEMA).repartition(4)
    got, want = results(neighbours.nearest(table, F.col("vec_id") % 10 == 0, 20).collect()), plain(rows, lambda i: i % 10 == 0, 20)
    assert got.keys() == {i for i, near in want.items() if near}
    for i in got:
        assert [j for j, _ in got[i]] == [j for j, _ in want[i]] and np.allclose([s for _, s in got[i]], [s for _, s in want[i]], rtol=1e-12)
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0
    assert neighbours.nearest(table, F.lit(False)).count() == 0


def test_forest_finds_most_without_comparing_all():
    rng = np.random.default_rng(2)
    apart, crowds = rng.normal(size=(15000, 64)), rng.normal(size=(300, 1, 32)) + 0.3 * rng.normal(size=(300, 50, 32))
    for vectors, least in ((apart, 1), (crowds.reshape(-1, 32), 0.9)):
        vectors = vectors / np.linalg.norm(vectors, axis=1)[:, None] * rng.uniform(least, 1, (len(vectors), 1))
        forest = neighbours.Forest(vectors, np.linalg.norm(vectors, axis=1).max())
        seen, best = [], forest._best
        forest._best = lambda q, u, places, k, length: (seen.append(len(places) if length else len(vectors)), best(q, u, places, k, length))[1]
        queries = vectors[::150]
        found = forest.nearest(queries, 20)
        want = np.argsort(-(queries @ vectors.T), axis=1)[:, :20]
        recall = np.mean([len(set(places[np.argsort(-scores)[:20]]) & set(w)) / 20 for (places, scores), w in zip(found, want)])
        assert recall >= 0.9 and sum(seen) < 0.8 * len(queries) * len(vectors)


def test_recall_on_stored_vectors(spark, data_root):
    tables = f"{data_root}/sf0.1"
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding").collect()]
    got, want = results(jobs.nearest_vectors(spark, tables).collect()), plain(rows, lambda i: i % 20 == 0, 20)
    assert got.keys() == want.keys() and all(len(got[i]) == len(want[i]) for i in got)
    assert np.mean([len(dict(got[i]).keys() & dict(want[i]).keys()) / len(want[i]) for i in got]) >= 0.9
