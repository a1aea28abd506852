"""Vectors clustered around centroids, in whole numbers, so that every run gives the same clusters.

The nearest centroid is found without measuring all distances. Centroids are
sorted by the mean of their components, and a search goes outward from the
vector's own mean. Two vectors of d components are at least as far apart as the
difference of their means times the root of d, and the difference of their
deviations adds to that; so most centroids are rejected by two numbers kept for
each vector. Distances that remain are computed exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feastline.llm.common import table, written

# Components in a vector, units in 1.0, centroids, and rounds of moving them.
DIMENSIONS, SCALE, CLUSTERS, ROUNDS = 64, 1024, 8, 10
# Largest component in units for which squared distances stay exact in 64 bits.
LARGEST = 1 << 27
# Vectors compared at once.
AT_ONCE = 4096


def in_units(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, x) of the vectors that take part, in whole units, rounded down."""
    v = F.transform(vector_column, lambda x: x.cast("double"))
    whole = F.size(vector_column) == DIMENSIONS
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (x >= -LARGEST / SCALE) & (x < LARGEST / SCALE))
    units = F.transform(v, lambda x: F.floor(x * SCALE).cast("int"))
    return vectors.where(whole & F.coalesce(finite, F.lit(False))).select(id_column, units.alias("x"))


class Centroids:
    """Centroids sorted by mean, with their deviations."""

    def __init__(self, rows: np.ndarray):
        order = np.argsort(rows.sum(axis=1), kind="stable")
        self.number, self.rows = order, rows[order]
        self.sums, self.deviations = profile(self.rows)

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector the number of its nearest centroid (ties: the smaller) and the squared distance."""
        sums, deviations = profile(x)
        number, best = np.full(len(x), len(self.rows)), np.full(len(x), np.iinfo(np.int64).max)
        # Going outward, the centroids below and above are taken as their means come.
        right = np.searchsorted(self.sums, sums)
        left = right - 1
        open_ = np.arange(len(x))
        while len(open_):
            below, above = left[open_], right[open_]
            gap_below = np.where(below >= 0, sums[open_] - self.sums[below], np.inf)
            gap_above = np.where(above < len(self.rows), self.sums[np.minimum(above, len(self.rows) - 1)] - sums[open_], np.inf)
            down = gap_below <= gap_above
            gap = np.minimum(gap_below, gap_above)
            # The bounds are floating-point numbers: they are lowered by more than their error.
            by_mean = gap**2 / x.shape[1]
            within = by_mean * (1 - 1e-5) - 1e-3 <= best[open_]
            open_, down, by_mean = open_[within], down[within], by_mean[within]
            c = np.where(down, left[open_], right[open_])
            left[open_[down]] -= 1
            right[open_[~down]] += 1
            by_both = by_mean + (deviations[open_] - self.deviations[c]) ** 2
            near = by_both * (1 - 1e-5) - 1e-3 <= best[open_]
            rows, c = open_[near], c[near]
            distance = ((x[rows] - self.rows[c]) ** 2).sum(axis=1)
            closer = (distance < best[rows]) | ((distance == best[rows]) & (self.number[c] < number[rows]))
            number[rows[closer]], best[rows[closer]] = self.number[c[closer]], distance[closer]
        return number, best


def profile(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sum of each row's components and the length of what differs from their mean."""
    sums = x.sum(axis=1).astype(np.float64)
    centred = x - (sums / x.shape[1])[:, None]
    return sums, np.sqrt((centred**2).sum(axis=1))


def vectors_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Arrow batches of at most ``AT_ONCE`` rows with their vectors as a matrix."""
    for batch in batches:
        for start in range(0, batch.num_rows, AT_ONCE):
            part = batch.slice(start, AT_ONCE)
            yield part, part.column("x").flatten().to_numpy().astype(np.int64).reshape(part.num_rows, DIMENSIONS)


def moved(units: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean of its vectors, rounded down; one without any stays."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searched = Centroids(centroids)
        sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for _, x in vectors_of(batches):
            number, _ = searched.nearest(x)
            np.add.at(sums, number, x)
            counts += np.bincount(number, minlength=len(counts))
        held = np.flatnonzero(counts)
        columns = [pa.array(held), pa.array(counts[held]), pa.array(list(sums[held]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", "sums"])

    # One row for each task and centroid, added up to one for each centroid.
    added = units.mapInArrow(total, "cluster bigint, n bigint, sums array<bigint>").groupBy("cluster").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(DIMENSIONS)]).alias("sums")
    )
    out = centroids.copy()
    for cluster, n, sums in added.collect():
        out[cluster] = [int(s) // n for s in sums]
    return out


def clustered(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", clusters: int = CLUSTERS,
    rounds: int = ROUNDS, seed: int = 3,
) -> tuple[DataFrame, np.ndarray]:
    """(id, cluster, distance) of every vector that takes part, and the final centroids in units.

    The first centroids are the vectors whose ids hash lowest. Each round assigns
    every vector to its nearest centroid and moves the centroids. Vectors of
    another length than 64, or with components that are null, not finite or
    131,072 or more in size, take no part. With fewer vectors than ``clusters`` each
    starts a centroid of its own; with none the result is empty. Repeated rows
    count each time. Other columns are ignored.
    """
    spark = vectors.sparkSession
    units = written(in_units(vectors, id_column, vector_column), spark, "vector-units")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    first = units.orderBy(drawn, "x").limit(clusters).collect()
    centroids = np.array([r["x"] for r in first], np.int64).reshape(len(first), DIMENSIONS)
    for _ in range(rounds if len(first) else 0):
        before, centroids = centroids, moved(units, centroids)
        if (before == centroids).all():
            break  # Further rounds would change nothing.

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searched = Centroids(centroids)
        for part, x in vectors_of(batches):
            number, distance = searched.nearest(x)
            columns = [part.column(id_column), pa.array(number.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, [id_column, "cluster", "distance"])

    id_type = units.schema[id_column].dataType.simpleString()
    assigned = units.mapInArrow(assign, f"`{id_column}` {id_type}, cluster int, distance bigint")
    return written(assigned, spark, "clusters"), centroids


def cluster_report(spark, folder: str) -> DataFrame:
    """Every vector's cluster and distance, with the inertia of its cluster and of all, and a digest of its centroid."""
    assigned, centroids = clustered(table(spark, folder, "embeddings"))
    sums = {r["cluster"]: r["s"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = [(k, s, sum(sums.values()), digests[k]) for k, s in sums.items()]
    # One row for each cluster.
    about = spark.createDataFrame(about, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
