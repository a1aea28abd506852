"""Nearest vectors by inner product, through an inverted multi-index.

Vectors are cut into two halves, and each half is quantised with a codebook of
its own. A pair of centroids, one for each half, names a cell, so two small
codebooks divide the space finely. A query visits cells in the order of the inner
products to be expected there, until the cells hold a given share of all vectors,
and ranks what they hold by exact inner products. What to expect is the product
with both centroids, and more where vectors lie far from them: the largest
products are often with long vectors, whatever cell they are in.

The index is cut into a fixed number of parts, whatever its size, and each group of
queries meets each part in one task, which reads the part piece by piece and keeps
only the nearest so far. So a query brings back a fixed number of rows at most, and
a task holds a bounded number of vectors. A query brings along how far down the
order of cells it goes, not a list of the cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feastline.llm.common import table, written

# Rows on which the codebooks are fitted, at most.
SAMPLE_ROWS = 20_000
# Share of all vectors whose cells a query visits. Vectors without clusters need most of
# them for nine in ten true neighbours; clustered ones need far less.
VISITED = 0.7
# Components of index vectors, and of queries, that one task holds, at most about.
HELD = 1 << 23
# Parts of the index, and groups of queries at least. A query brings back up to ``k`` rows from each part.
PARTS, GROUPS = 16, 2
# Queries and vectors multiplied at once.
BLOCK = 1024
# How many standard deviations above its mean product a cell is expected to reach.
REACH = 2.0
ROUNDS = 12


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Rows (vec_id, v) that can be compared: finite, not all zero, of the most frequent length, one for each id."""
    v = F.col("v")
    rows = vectors.select(F.col(id_column).cast("bigint").alias("vec_id"), F.col(vector_column).alias("v")).where(
        v.isNotNull() & F.col("vec_id").isNotNull()
        & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(v, lambda x: x != 0)
    )
    lengths = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").limit(1)
    rows = rows.where(F.size("v") == lengths.select("n").scalar())
    return rows.groupBy("vec_id").agg(F.min("v").alias("v"))


def codebook(points: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """Centroids of ``points`` by k-means from a random start."""
    centroids = points[rng.choice(len(points), size, replace=False)]
    for _ in range(ROUNDS):
        nearest = distances(points, centroids).argmin(axis=1)
        for k in range(size):
            if (own := nearest == k).any():
                centroids[k] = points[own].mean(axis=0)
    return centroids


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances, less each point's own square."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def shortfalls(queries: np.ndarray, centroids: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """For each query and centroid, the largest product to be expected around the centroid, negated.

    ``spread`` is the standard deviation, in one dimension, of the vectors around each centroid.
    """
    return -(queries @ centroids.T) - REACH * np.linalg.norm(queries, axis=1)[:, None] * spread


def cells_in_order(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: float) -> list[int]:
    """Cells by rising ``first[i] + second[j]`` until they hold ``wanted`` vectors; cells without any are passed over."""
    order = np.argsort((first[:, None] + second).ravel(), kind="stable")
    order = order[sizes[order] > 0]
    return order[: np.searchsorted(np.cumsum(sizes[order]), wanted) + 1].tolist()


def places_in_runs(keys: np.ndarray) -> np.ndarray:
    """0, 1, ... within each run of equal keys."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return np.arange(len(keys)) - np.repeat(starts, np.diff(np.append(starts, len(keys))))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest_first(found: pa.Table, k: int) -> pa.Table:
    """The ``k`` best of (query_id, vec_id, score) for each query, by query and rank; ties go to the smaller id."""
    query, own, score = (found[c].to_numpy() for c in ("query_id", "vec_id", "score"))
    order = np.lexsort((own, -score, query))
    return found.take(order[places_in_runs(query[order]) < k])


class Best:
    """The ``k`` largest inner products of each query in a block with the vectors seen so far.

    ``least`` is the score that a vector must reach to be of interest to a query.
    """

    def __init__(
        self, ids: np.ndarray, queries: np.ndarray, least: np.ndarray, own: np.ndarray, vectors: np.ndarray, longest: float, k: int
    ):
        self.ids, self.queries, self.own, self.vectors, self.k = ids, queries, own, vectors, k
        # Matrix products differ by rounding from the exact scores; no more than by this.
        self.slack = 4e-16 * queries.shape[1] * longest * np.linalg.norm(queries, axis=1)
        self.least = least - 2 * self.slack
        self.seen: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.waiting = 0

    def see(self, visitors: np.ndarray, start: int, end: int) -> None:
        """Compare the queries at ``visitors`` with the vectors from ``start`` to ``end``."""
        products = self.queries[visitors] @ self.vectors[start:end].astype(np.float64).T
        least = self.least[visitors]
        if end - start > self.k + 1 and np.isneginf(least).any():
            # One of them may be the query itself.
            least = np.maximum(least, np.partition(products, -self.k - 1, axis=1)[:, -self.k - 1] - 2 * self.slack[visitors])
        near = np.flatnonzero(products >= least[:, None])
        query, vector = np.divmod(near, end - start)
        query, vector = visitors[query], vector + start
        other = self.ids[query] != self.own[vector]
        self.seen.append((query[other], vector[other], products.ravel()[near[other]]))
        self.waiting += len(near)
        if self.waiting > 64 * BLOCK:
            self.thin()

    def thin(self) -> None:
        """Keep what may still be among the best."""
        none = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        query, vector, product = (np.concatenate(c) for c in zip(none, *self.seen, strict=True))
        order = np.lexsort((-product, query))
        last = order[places_in_runs(query[order]) == self.k - 1]
        self.least[query[last]] = np.maximum(self.least[query[last]], product[last] - 2 * self.slack[query[last]])
        kept = product >= self.least[query]
        self.seen, self.waiting = [(query[kept], vector[kept], product[kept])], 0

    def found(self) -> pa.Table:
        """The best by exact scores; ties go to the smaller id."""
        self.thin()
        query, vector, _ = self.seen[0]
        # Products are summed in the order of the dimensions, so equal vectors score alike everywhere.
        score = np.zeros(len(query))
        for d in range(self.queries.shape[1]):
            score += self.queries[query, d] * self.vectors[vector, d]
        return nearest_first(pa.table([self.ids[query], self.own[vector], score], ["query_id", "vec_id", "score"]), self.k)


def best_of_parts(vectors: DataFrame, is_query, k: int, visited: float, id_column: str, vector_column: str) -> DataFrame:
    """The ``k`` nearest (query_id, vec_id, score) that each query finds in each part of the index; see ``nearest``."""
    spark = vectors.sparkSession
    rows = written(usable(vectors, id_column, vector_column), spark, "vectors")
    total = rows.count()
    if total < 2:
        return spark.createDataFrame([], "query_id bigint, vec_id bigint, score double")
    # A share of all rows, chosen by hash, that keeps the sample within its bound.
    share = min(1.0, SAMPLE_ROWS / total)
    chosen = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) <= int(share * (1 << 30))
    sample = np.stack(rows.where(chosen).select("v").toPandas()["v"]).astype(np.float64)
    half = (sample.shape[1] + 1) // 2
    size = max(1, min(256, len(sample) // 4, round(math.sqrt(total / 256))))
    rng = np.random.default_rng(0)
    books = spark.sparkContext.broadcast([codebook(sample[:, :half].copy(), size, rng), codebook(sample[:, half:].copy(), size, rng)])

    @F.pandas_udf("cell int, off_first double, off_second double")
    def place_of(v: pd.Series) -> pd.DataFrame:
        """A vector's cell, and its squared distances from both centroids."""
        x = np.stack(v).astype(np.float64)
        own, off = [], []
        for h, c in zip((x[:, :half], x[:, half:]), books.value, strict=True):
            own.append(distances(h, c).argmin(axis=1))
            off.append(((h - c[own[-1]]) ** 2).sum(axis=1))
        return pd.DataFrame({"cell": own[0] * size + own[1], "off_first": off[0], "off_second": off[1]})

    placed = written(rows.withColumn("at", place_of("v")).select("vec_id", "v", "at.*"), spark, "vector-cells")
    # One row for each cell: at most 256 x 256.
    counts, off = np.zeros(size * size, np.int64), np.zeros((2, size * size))
    for r in placed.groupBy("cell").agg(F.count("*").alias("n"), F.sum("off_first").alias("first"), F.sum("off_second").alias("second")).collect():
        counts[r["cell"]], off[:, r["cell"]] = r["n"], (r["first"], r["second"])
    # A centroid's vectors are those of all cells that it names.
    spreads = [
        np.sqrt(o.reshape(size, size).sum(axis=axis) / np.maximum(1, counts.reshape(size, size).sum(axis=axis)) / max(1, dimensions))
        for o, axis, dimensions in zip(off, (1, 0), (half, sample.shape[1] - half), strict=True)
    ]
    most = max(1, HELD // sample.shape[1])
    groups = max(GROUPS, -(-placed.where(is_query).count() // most))
    # Parts hold whole cells as far as they can; a crowded cell is spread over several.
    starts = np.cumsum(counts) - counts
    cells = spark.createDataFrame([(int(c), int(starts[c]), int(counts[c])) for c in counts.nonzero()[0]], "cell int, start bigint, n bigint")
    place = F.col("start") + F.pmod(F.xxhash64("vec_id"), F.col("n"))
    index = placed.join(F.broadcast(cells), "cell").select(
        "vec_id", "v", "cell", F.floor(place * PARTS / total).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"),
    )

    def expected(x: np.ndarray) -> list[np.ndarray]:
        return [shortfalls(h, c, s) for h, c, s in zip((x[:, :half], x[:, half:]), books.value, spreads, strict=True)]

    @F.pandas_udf("double")
    def last_visit(v: pd.Series) -> pd.Series:
        """How far down the order of cells a query goes."""
        out = []
        for first, second in zip(*expected(np.stack(v).astype(np.float64)), strict=True):
            i, j = divmod(cells_in_order(first, second, counts, max(visited * total, k + 1))[-1], size)
            # A little further, since sums may differ in rounding where they are compared.
            out.append(first[i] + second[j] + 1e-9 * (np.abs(first).max() + np.abs(second).max()))
        return pd.Series(out)

    queries = placed.where(is_query).select("vec_id", "v", last_visit("v").alias("last")).select(
        "*", F.lit(-1).alias("cell"), F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("group"),
        F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"),
    )

    def meet(asked: pa.Table, held: pa.Table, before: pa.Table) -> pa.Table:
        """The best of each query, given the best ``before`` it met the vectors ``held``."""
        ids, last, x = asked["vec_id"].to_numpy(), asked["last"].to_numpy(), matrix(asked["v"])
        own, cell, y = held["vec_id"].to_numpy(), held["cell"].to_numpy(), matrix(held["v"])
        full = np.flatnonzero(places_in_runs(before["query_id"].to_numpy()) == k - 1)
        least = np.full(len(ids), -np.inf)
        least[np.searchsorted(ids, before["query_id"].to_numpy()[full])] = before["score"].to_numpy()[full]
        # A query takes at most k of equal vectors, those with the smallest ids, and may be one itself.
        same = np.unique(np.ascontiguousarray(y).view(f"V{y.itemsize * y.shape[1]}").ravel(), return_inverse=True)[1]
        order = np.lexsort((own, same))
        order = order[places_in_runs(same[order]) <= k]
        order = order[np.argsort(cell[order], kind="stable")]
        own, cell, y = own[order], cell[order], y[order]
        longest = max(np.linalg.norm(y[i : i + BLOCK].astype(np.float64), axis=1).max() for i in range(0, len(y), BLOCK))
        edges = np.append(np.flatnonzero(places_in_runs(cell) % BLOCK == 0), len(cell))
        found = [before]
        for start in range(0, len(ids), BLOCK):
            block = slice(start, start + BLOCK)
            best = Best(ids[block], x[block].astype(np.float64), least[block], own, y, longest, k)
            first, second = expected(best.queries)
            for begin, end in zip(edges[:-1], edges[1:], strict=True):
                i, j = divmod(cell[begin], size)
                visitors = np.flatnonzero(first[:, i] + second[:, j] <= last[block])
                if len(visitors):
                    best.see(visitors, begin, end)
            found.append(best.found())
        return nearest_first(pa.concat_tables(found), k)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A group of queries, sorted by id, and then the vectors of one part, sorted by cell."""
        found = pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], ["query_id", "vec_id", "score"])
        asked, held, rows = [], [], 0
        for batch in batches:
            n = int((batch.column("cell").to_numpy() < 0).sum())
            asked += [batch.slice(0, n)] if n else []
            held += [batch.slice(n)] if n < batch.num_rows else []
            rows += batch.num_rows - n
            if asked and rows >= most:
                found = meet(pa.Table.from_batches(asked), pa.Table.from_batches(held), found)
            if not asked or rows >= most:
                held, rows = [], 0
        if asked and held:
            found = meet(pa.Table.from_batches(asked), pa.Table.from_batches(held), found)
        yield from found.combine_chunks().to_batches()

    met = queries.unionByName(index, allowMissingColumns=True).repartition("group", "part").sortWithinPartitions("group", "part", "cell", "vec_id")
    return met.groupBy("group", "part").applyInArrow(search, "query_id bigint, vec_id bigint, score double")


def nearest(
    vectors: DataFrame,
    is_query,
    k: int = 20,
    visited: float = VISITED,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest other vectors found for each row that ``is_query`` (a condition on vec_id) selects.

    Returns query_id, rank (from 1), vec_id and score, the inner product in double
    precision; ties go to the smaller vec_id. Vectors that are null, zero or hold
    null or non-finite components take no part, nor do those without an id or of
    another length than most. A repeated id counts once, with its least vector.
    With ``k`` other vectors or fewer, all are returned. Other columns are ignored.
    """
    scored = best_of_parts(vectors, is_query, k, visited, id_column, vector_column)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def neighbours_of_every_twentieth(spark, folder: str) -> DataFrame:
    """The 20 nearest vectors of each row whose vec_id is divisible by 20, among all rows."""
    return nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
