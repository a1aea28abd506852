"""Links against all pairs, on made-up vectors with groups, chains, copies and odd rows."""

import math

import numpy as np
import pytest

from feastline.llm import close_vectors
from feastline.llm.close_vectors import close_groups, close_pairs, cover_tree


def all_pairs(rows, least=0.98):
    def direction(v):
        if v is None or not len(v) or any(x is None or not math.isfinite(x) for x in v) or not any(v):
            return None
        v = np.array(v) / max(map(abs, v))
        return v / np.linalg.norm(v)

    units = [direction(v) if label is not None and i is not None else None for i, v, label in rows]
    linked = {k: set() for k in range(len(rows))}
    for i in range(len(rows)):
        for j in range(i):
            a, b = units[i], units[j]
            if a is not None and b is not None and rows[i][2] == rows[j][2] and len(a) == len(b) and a @ b >= least:
                linked[i].add(j)
                linked[j].add(i)
    out = []
    for k, (i, _, _) in enumerate(rows):
        seen, todo = {k}, [k]
        while todo:
            new = linked[todo.pop()] - seen
            seen |= new
            todo += new
        low = min((rows[s][0] for s in seen), default=None) if i is not None else None
        out.append((i, len(linked[k]), low, i is not None and low == i))
    return sorted(out, key=str)


@pytest.mark.parametrize("block", [1000, 20])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(close_vectors, "BLOCK", block)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 16))
    rows = []
    for i in range(240):  # groups, tight and loose, under two labels
        spread = (0.01, 0.1, 0.14, 0.3)[i % 4]
        rows.append((1000 - i, (centres[i % 6] + spread * rng.normal(size=16)).tolist(), i % 2))
    for i in range(40):  # a chain on a circle, of which only neighbours are linked
        rows.append((2000 + i, [math.cos(i * 0.15), math.sin(i * 0.15)] + [0.0] * 14, 2))
    rows += [(3000 + i, [2.0] * 16, 1) for i in range(60)] + [(2999, [7.0] * 16, 1), (3000, [2.0] * 16, 1)]
    rows += [(4000, None, 1), (4001, [0.0] * 16, 1), (4002, [math.nan] + [1.0] * 15, 1), (4003, [None] + [1.0] * 15, 1),
             (4004, [math.inf] * 16, 1), (4005, [2.0] * 16, None), (None, [2.0] * 16, 1), (4006, [2.0] * 15, 1),
             (4007, [1e300] * 16, 1), (4008, [], 1)]
    df = spark.createDataFrame([(*r, 5) for r in rows], "vec_id long, embedding array<double>, label int, copies int")
    assert sorted(map(tuple, close_groups(df).collect()), key=str) == all_pairs(rows)


def test_trees_find_every_pair_and_rule_out_far_ones():
    rng = np.random.default_rng(4)
    x = np.repeat(rng.normal(size=(30, 8)), 10, axis=0) + 0.05 * rng.normal(size=(300, 8))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    a, b = (cover_tree(np.arange(len(p)), np.ones(len(p), np.int64), p) for p in (x[::2], x[1::2]))
    found_a, found_b, _, _ = close_pairs(a, b, 0.98)
    every = x[::2] @ x[1::2].T >= 0.98
    assert (found_a == every.sum(axis=1)).all() and (found_b == every.sum(axis=0)).all() and every.any()
    for level in a.levels:
        below = np.linalg.norm(a.units - a.units[level.points[level.node_of]], axis=1)
        assert (below <= level.radii[level.node_of] + 1e-6).all()


def test_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert close_groups(empty).count() == 0
