"""Pairs of nearly equal vectors, found exactly by comparing cover trees.

A cover tree groups points at nested levels whose radii halve from one to the
next. Every node is one of its points, and all points below it lie within its
covering radius. To find the close pairs of two trees, their nodes are compared
level by level. A pair of nodes too far apart for any close points below them is
dropped with everything below it, and one so close that all points below must be
close is counted as a whole.

Vectors are compared only under equal labels. Those of a label are dealt into
blocks of bounded size by the nearest of a few sampled vectors, each block gets a
tree, and pairs of blocks are compared in tasks of their own unless their top
nodes already rule out a close pair.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feastline.llm.common import table, written
from feastline.llm.near_duplicates import least_reachable
from feastline.operators.duplicates import connected_groups

LEAST_COSINE = 0.98
# Separation of the nodes at each level below the top, as distances between unit vectors.
RADII = (1.0, 0.5, 0.25, 0.125, 0.0625)
# Vectors in a block, on average at most.
BLOCK = 1000
# Vectors, at most about, by which others are dealt into blocks.
GUIDES = 4096
# Rows of a label and vector that are equal are joined with what is known of them over this many lanes.
LANES = 16
# More than the rounding error of a distance between unit vectors.
SLACK = 1e-7


@dataclass
class Level:
    """Nodes of one level: each node's point and covering radius, and the node of every point."""

    points: np.ndarray
    radii: np.ndarray
    node_of: np.ndarray


@dataclass
class CoverTree:
    """Unit vectors with their ids, the number of copies of each, and the levels above them from the top down."""

    ids: np.ndarray
    copies: np.ndarray
    units: np.ndarray
    levels: list[Level]


def gaps(cosines: np.ndarray) -> np.ndarray:
    """Distances between unit vectors of which the inner products are given."""
    return np.sqrt(np.maximum(0.0, 2 - 2 * cosines))


def cover_tree(ids: np.ndarray, copies: np.ndarray, units: np.ndarray) -> CoverTree:
    """The tree over unit vectors; each node's children include its own point."""
    apart = gaps(units @ units.T)
    everything = np.arange(len(ids))
    node_of = np.zeros(len(ids), np.int64)
    points = np.zeros(1, np.int64)
    levels = [Level(points, apart[0].max(keepdims=True), node_of)]
    for radius in RADII:
        left, below, held = np.ones(len(ids), bool), np.empty(len(ids), np.int64), []
        for p in np.concatenate([points, everything]).tolist():
            if left[p]:
                near = left & (node_of == node_of[p]) & (apart[p] <= radius)
                near[p] = True
                below[near] = len(held)
                left &= ~near
                held.append(p)
        points, node_of = np.array(held), below
        reach = np.zeros(len(points))
        np.maximum.at(reach, node_of, apart[points[node_of], everything])
        levels.append(Level(points, reach, node_of))
    levels.append(Level(everything, np.zeros(len(ids)), everything))
    return CoverTree(ids, copies, units, levels)


def close_pairs(a: CoverTree, b: CoverTree, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links between the points of two trees with a cosine of at least ``least``.

    Returns for each point of ``a`` and of ``b`` how many rows of the other tree
    it is linked to, and pairs of ids that connect all that the links connect. A
    tree compared with itself links every point to itself, too.
    """
    within = gaps(np.float64(least))
    found_a, found_b = np.zeros(len(a.ids), np.int64), np.zeros(len(b.ids), np.int64)
    joined: list[tuple[np.ndarray, np.ndarray]] = []
    alive, above = np.ones((1, 1), bool), None
    for depth, (x, y) in enumerate(zip(a.levels, b.levels, strict=True)):
        if above:
            # Children of pairs that are still open.
            alive = alive[above[0].node_of[x.points]][:, above[1].node_of[y.points]]
        above = x, y
        i, j = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
        if not len(i):
            break
        cosines = a.units[x.points[i]] @ b.units[y.points[j]].T
        part = alive[np.ix_(i, j)]
        if depth == len(a.levels) - 1:
            whole = part & (cosines >= least)
        else:
            apart, reach = gaps(cosines), x.radii[i][:, None] + y.radii[j]
            whole = part & (apart + reach <= within - SLACK)
            alive = np.zeros_like(alive)
            alive[np.ix_(i, j)] = part & ~whole & (apart <= within + reach + SLACK)
        if whole.any():
            r, c = np.nonzero(whole)
            r, c = i[r], j[c]
            rows_x = np.bincount(x.node_of, a.copies, len(x.points)).astype(np.int64)
            rows_y = np.bincount(y.node_of, b.copies, len(y.points)).astype(np.int64)
            found_a += np.bincount(r, rows_y[c], len(x.points)).astype(np.int64)[x.node_of]
            found_b += np.bincount(c, rows_x[r], len(y.points)).astype(np.int64)[y.node_of]
            # All points below one node are linked to all below the other, and so connected with each other.
            joined.append((a.ids[x.points[r]], b.ids[y.points[c]]))
            for tree, level, nodes in ((a, x, r), (b, y, c)):
                inside = np.isin(level.node_of, nodes)
                joined.append((tree.ids[inside], tree.ids[level.points[level.node_of[inside]]]))
    u, v = (np.concatenate(side) for side in zip(*joined, strict=True)) if joined else (np.empty(0, np.int64),) * 2
    return found_a, found_b, u, v


def unit_rows(v: pd.Series) -> np.ndarray:
    """Vectors of equal length scaled to length 1, without overflow."""
    x = np.stack(v).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def usable(rows: DataFrame) -> DataFrame:
    """Different vectors (label, v) that can be linked, with the least id and the number of rows of each."""
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = rows.where(
        F.col("node").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite & F.exists("v", lambda x: x != 0), F.lit(False))
    )
    return known.groupBy("label", "v").agg(F.min("node").alias("node"), F.count(F.lit(1)).alias("copies"))


def in_blocks(points: DataFrame, total: int) -> DataFrame:
    """A cover tree for each block of at most about ``BLOCK`` vectors with equal labels and lengths."""
    spark = points.sparkSession
    share = min(1.0, min(GUIDES, total / BLOCK) / max(1, total))
    chosen = F.pmod(F.xxhash64("node"), F.lit(1 << 40)) < int(share * (1 << 40))
    guides: dict[tuple, np.ndarray] = {}
    sampled = points.where(chosen).select(F.xxhash64("label", F.size("v")).alias("kind"), "v").collect()
    for kind in {r["kind"] for r in sampled}:
        guides[kind] = unit_rows(pd.Series([r["v"] for r in sampled if r["kind"] == kind]))
    shipped = spark.sparkContext.broadcast(guides)

    @F.pandas_udf("int")
    def nearest_guide(kind: pd.Series, v: pd.Series) -> pd.Series:
        out = np.zeros(len(v), np.int32)
        for k, own in kind.groupby(kind).groups.items():
            if k in shipped.value:
                places = kind.index.get_indexer(own)
                out[places] = (unit_rows(v.loc[own]) @ shipped.value[k].T).argmax(axis=1)
        return pd.Series(out)

    dealt = written(points.withColumn("kind", F.xxhash64("label", F.size("v"))).withColumn("guide", nearest_guide("kind", "v")), spark, "dealt-vectors")
    sizes = dealt.groupBy("kind", "guide").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("packs"))
    packed = dealt.join(sizes, ["kind", "guide"]).withColumn("pack", F.pmod(F.xxhash64("node", F.lit(1)), F.col("packs")))

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        tree = cover_tree(rows["node"].to_numpy(), rows["copies"].to_numpy(), unit_rows(rows["v"]))
        top = tree.levels[0]
        return pd.DataFrame({
            "kind": [key[0]], "block": [f"{key[1]}:{key[2]}"], "centre": [tree.units[top.points[0]]], "radius": top.radii, "tree": [pickle.dumps(tree)],
        })

    trees = packed.select("kind", "guide", "pack", "node", "copies", "v").groupBy("kind", "guide", "pack").applyInPandas(
        build, "kind bigint, block string, centre array<double>, radius double, tree binary"
    )
    return written(trees, spark, "cover-trees")


def links(trees: DataFrame, least: float) -> DataFrame:
    """(node, other, found): links found for a node in one pair of blocks, and a node connected with it."""
    top = trees.select("kind", "block", "centre", "radius")
    a, b = (top.select("kind", *[F.col(c).alias(f"{c}_{side}") for c in ("block", "centre", "radius")]) for side in "ab")
    cosine = F.aggregate(F.zip_with("centre_a", "centre_b", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    apart = F.sqrt(F.greatest(F.lit(0.0), 2 - 2 * cosine))
    reach = F.col("radius_a") + F.col("radius_b") + float(gaps(np.float64(least))) + SLACK
    # Tops only; the vectors follow for pairs that may hold a link.
    pairs = a.join(b, "kind").where((F.col("block_a") <= F.col("block_b")) & (apart <= reach)).select("kind", "block_a", "block_b")
    for side in "ab":
        own = trees.select("kind", F.col("block").alias(f"block_{side}"), F.col("tree").alias(f"tree_{side}"))
        pairs = pairs.join(own, ["kind", f"block_{side}"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for same, first, second in batch.itertuples(index=False):
                a = pickle.loads(first)
                b = a if same else pickle.loads(second)
                found_a, found_b, u, v = close_pairs(a, b, least)
                if not len(u):
                    continue
                if same:
                    # Each point has met itself, all its copies included.
                    found = pd.Series(found_a - a.copies, a.ids)
                else:
                    found = pd.concat([pd.Series(found_a, a.ids), pd.Series(found_b, b.ids)])
                nodes, roots = least_reachable(u, v)
                out = pd.DataFrame({"node": nodes, "other": roots, "found": found.reindex(nodes).to_numpy()})
                yield out[(out["found"] > 0) | (out["node"] != out["other"])]

    return pairs.select((F.col("block_a") == F.col("block_b")).alias("same"), "tree_a", "tree_b").mapInPandas(
        compare, "node bigint, other bigint, found bigint"
    )


def close_groups(
    vectors: DataFrame, least: float = LEAST_COSINE, id_column: str = "vec_id", vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """For every row how many others it is linked to, and the group that its links lead to.

    Two rows are linked if their labels are equal and the cosine of their vectors,
    in double precision, is ``least`` or more. Returns (id, n_links, component_id,
    kept): ``component_id`` is the least id that can be reached by links, and
    ``kept`` marks the row that has it. Vectors that are null, zero or hold null
    or non-finite components are linked with nothing, nor are rows without a label
    or an id, nor vectors of different lengths. Repeated rows link like other
    equal vectors. Other columns are ignored; an empty table gives an empty one.
    """
    spark = vectors.sparkSession
    v = F.transform(vector_column, lambda x: x.cast("double"))
    rows = written(
        vectors.select(F.col(id_column).cast("bigint").alias("node"), F.col(label_column).alias("label"), v.alias("v")), spark, "vectors"
    )
    points = written(usable(rows), spark, "different-vectors")
    found = written(links(in_blocks(points, points.count()), least), spark, "vector-links")
    groups = connected_groups(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    lowest = groups.groupBy("root").agg(F.min("node").alias("component_id"))
    component = groups.join(lowest, "root").select("node", "component_id")
    others = found.groupBy("node").agg(F.sum("found").alias("others"))
    # Only vectors with links need a look-up; equal ones may be very many, so they are spread over lanes.
    linked = points.join(others, "node", "left").join(component, "node", "left").where("copies > 1 or others > 0").select(
        F.col("label"), F.col("v"), (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "node").alias("component_id"), F.explode(F.sequence(F.lit(0), F.lit(LANES - 1))).alias("lane"),
    )
    lanes = rows.withColumn("lane", F.pmod(F.hash("node"), F.lit(LANES)))
    joined = lanes.where(F.col("node").isNotNull()).join(linked, ["label", "v", "lane"], "left")
    joined = joined.unionByName(lanes.where(F.col("node").isNull()), allowMissingColumns=True)
    component_id = F.coalesce("component_id", "node")
    return joined.select(
        F.col("node").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component_id.alias("component_id"), F.coalesce(component_id == F.col("node"), F.lit(False)).alias("kept"),
    )


def vector_groups(spark, folder: str) -> DataFrame:
    """Links and groups of nearly equal vectors under each label."""
    return close_groups(table(spark, folder, "embeddings"))
