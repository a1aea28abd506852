import numpy as np
from pyspark.sql import functions as F

from feastline.llm import neighbours
from feastline.llm.neighbours import cells_in_order, nearest, neighbours_of_every_twentieth


def brute(rows, k=20):
    out = {}
    for q, v in rows:
        if q % 20 == 0:
            scored = sorted((-float(np.dot(np.float64(v), np.float64(w))), i) for i, w in rows if i != q)
            out[q] = [(i, -s) for s, i in scored[:k]]
    return out


def test_odd_vectors(spark):
    rng = np.random.default_rng(1)
    good = [(i, rng.normal(size=6).astype(np.float32).tolist()) for i in range(60)]
    # Equal vectors tie; the smaller id comes first.
    good += [(i, good[3][1]) for i in range(100, 130)]
    bad = [(200, None), (220, [0.0] * 6), (240, [1.0, None] + [1.0] * 4), (260, [float("nan")] * 6), (280, [1.0, 2.0]), (None, good[0][1])]
    rows = [(i, v, 0.5) for i, v in good + bad] + [(20, good[20][1], 0.5)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score double")
    got = {}
    for r in nearest(df, F.col("vec_id") % 20 == 0, visited=1.0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    want = brute(good)
    assert got.keys() == want.keys()
    for q in want:
        assert [i for i, _ in got[q]] == [i for i, _ in want[q]]
        assert np.allclose([s for _, s in got[q]], [s for _, s in want[q]], rtol=1e-12)


def test_recall_on_the_whole_table(spark, sf_mid):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf_mid}/embeddings.parquet").collect()]
    want = brute(rows)
    got = {}
    for r in neighbours_of_every_twentieth(spark, sf_mid).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    recall = np.mean([len(got[q] & {i for i, _ in w}) / len(w) for q, w in want.items()])
    assert recall >= 0.9 and all(len(g) == 20 for g in got.values())


def test_recall_on_vectors_of_unequal_length(spark):
    rng = np.random.default_rng(4)
    v = rng.normal(size=(4000, 32)) * np.exp(rng.normal(size=(4000, 1)))
    rows = [(i, x.tolist()) for i, x in enumerate(v.astype(np.float32))]
    got = {}
    for r in nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    products = v[::20] @ v.T
    products[np.arange(200), np.arange(0, 4000, 20)] = -np.inf
    want = np.argsort(-products, axis=1)[:, :20]
    assert np.mean([len(got[20 * n] & set(w.tolist())) / 20 for n, w in enumerate(want)]) >= 0.9


def test_many_parts_of_queries_and_index(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "HELD", 40 * 5)
    rng = np.random.default_rng(7)
    rows = [(i, rng.normal(size=5).tolist()) for i in range(1500)]
    # Large groups of copies, and vectors that only double precision tells apart.
    rows += [(i, rows[i % 2][1]) for i in range(1500, 1900)]
    rows += [(1900 + i, [9.0 + i * 1e-12] * 5) for i in range(50)]
    got = {}
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for r in nearest(df, F.col("vec_id") % 20 == 0, visited=1.0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    by_id = dict(rows)

    def score(q, i):
        return sum(a * b for a, b in zip(by_id[q], by_id[i], strict=True))

    assert got == {q: sorted((i for i in by_id if i != q), key=lambda i: (-score(q, i), i))[:20] for q in by_id if q % 20 == 0}


def test_cells_come_by_summed_distance():
    a, b = np.array([3.0, 1.0, 2.0]), np.array([0.5, 0.1])
    order = cells_in_order(a, b, np.ones(6, int), 6)
    sums = [a[c // 2] + b[c % 2] for c in order]
    assert sums == sorted(sums) and len(order) == 6


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert nearest(spark.createDataFrame([], schema), F.col("vec_id") % 20 == 0).count() == 0
    two = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5])], schema)
    assert [tuple(r) for r in nearest(two, F.col("vec_id") % 20 == 0).collect()] == [(0, 1, 1, 0.5)]


def test_a_query_brings_back_no_more_rows_from_a_larger_index(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "HELD", 40 * 5)
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=5).tolist()) for i in range(2400)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for size in (800, 2400):
        found = neighbours.best_of_parts(df.where(F.col("vec_id") < size), F.col("vec_id") % 20 == 0, 1, 1.0, "vec_id", "embedding")
        assert size // 20 <= found.count() <= neighbours.PARTS * size // 20
