"""Clusters against a plain version that measures every distance with Python's own numbers."""

import hashlib
import math

import numpy as np
import pytest

from feastline.llm.centroids import Centroids, cluster_report, clustered


def plain_version(rows):
    units = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
             if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(units, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:8]
    centroids = [x for _, x in start]

    def nearest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c)), k) for k, c in enumerate(centroids))

    for _ in range(10):
        own = [nearest(x)[1] for _, x in units]
        for k in range(len(centroids)):
            held = [x for (_, x), o in zip(units, own) if o == k]
            if held:
                centroids[k] = [sum(c) // len(held) for c in zip(*held)]
    return sorted((i, nearest(x)[1], nearest(x)[0]) for i, x in units), centroids


@pytest.mark.parametrize("spread", [0.0, 3.0])
def test_equals_plain_version(spark, tmp_path, spread):
    rng = np.random.default_rng(5)
    centres = rng.normal(0, spread, (5, 64))
    rows = [(i, (centres[i % 5] + rng.normal(0, 0.2, 64)).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(150)]  # a very common vector
    rows += [(2000, [0.0] * 64), (2001, [1.0] * 63), (2002, None), (2003, [1.0] * 63 + [None]), (2004, [math.nan] * 64),
             (2005, [math.inf] + [0.0] * 63), (2006, []), rows[3]]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, cluster string")
    got, centroids = clustered(vectors)
    want, want_centroids = plain_version(rows)
    assert sorted(map(tuple, got.collect())) == want
    assert centroids.tolist() == want_centroids
    vectors.write.parquet(str(tmp_path / "embeddings.parquet"))
    report = cluster_report(spark, str(tmp_path)).collect()
    assert {r.inertia for r in report} == {sum(d for _, _, d in want)}
    for r in report:
        assert r.cluster_inertia == sum(d for _, k, d in want if k == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, want_centroids[r.cluster])).encode()).hexdigest()


def test_search_equals_all_distances_with_ties_and_many_centroids():
    rng = np.random.default_rng(6)
    centroids = rng.integers(-3, 4, (60, 64))
    centroids[30:40] = centroids[:10]
    x = np.concatenate([rng.integers(-4, 5, (500, 64)), centroids])
    number, distance = Centroids(centroids).nearest(x)
    every = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (distance == every.min(axis=1)).all() and (number == every.argmin(axis=1)).all()


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    got, _ = clustered(spark.createDataFrame([(4, [0.5] * 64), (9, [0.25] * 64)], schema))
    assert sorted((r.vec_id, r.distance) for r in got.collect()) == [(4, 0), (9, 0)]
    assert clustered(spark.createDataFrame([], schema))[0].count() == 0
