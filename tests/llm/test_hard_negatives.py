"""Hard negatives against scoring all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tourlake.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, score double, bucket string"  # the last two clash with inner names


def vectors(n, seed=0, copies=0):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(6, 8))
    rows = []
    for i in range(n):
        x = centres[draw.integers(6)] + 0.7 * draw.normal(size=8)
        rows.append((i, [float(v) for v in x / np.linalg.norm(x)], int(draw.integers(4)), None, "b"))
    rows += [(n + i, rows[0][1], i % 4, 1.0, None) for i in range(copies)]  # ties
    return rows


def want(rows, step):
    kept = [(i, np.floor(256 * np.array(e, np.float32).astype(float)).astype(int), label) for i, e, label, *_ in rows
            if label is not None and e and all(x is not None and math.isfinite(x) for x in e)]
    out = set()
    for anchor, vector, own in kept:
        if anchor % step:
            continue
        scored = sorted((-int(v @ vector), i, label) for i, v, label in kept if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == own][: H.POSITIVES]:
            near = [s for s in scored if s[2] != own and -80 * p <= -100 * s[0] <= -100 * p][: H.NEGATIVES]
            out |= {(anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("bucket_rows, anchors", [(H.BUCKET_ROWS, H.BLOCK_ANCHORS), (60, 10)])
def test_equal_to_all_pairs(spark, monkeypatch, bucket_rows, anchors):
    monkeypatch.setattr(H, "BUCKET_ROWS", bucket_rows)
    monkeypatch.setattr(H, "BLOCK_ANCHORS", anchors)
    odd = [(9000, None, 1, None, None), (9010, [], 1, None, None), (9020, [1.0, None] * 4, 1, None, None),
           (9030, [math.nan] * 8, 2, None, None), (9040, [math.inf] * 8, 2, None, None), (9050, [0.5] * 8, None, None, None)]
    rows = vectors(500, copies=150) + odd
    found = H.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.expr("vec_id % 10 = 0"))
    assert {tuple(r) for r in found.collect()} == want(rows, 10)


def test_few_or_no_rows(spark):
    few = vectors(6)
    found = H.hard_negatives(spark.createDataFrame(few, SCHEMA), F.expr("vec_id % 2 = 0"))
    assert {tuple(r) for r in found.collect()} == want(few, 2)
    assert H.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_the_tree_drops_subtrees_out_of_reach():
    draw = np.random.default_rng(1)
    data = (np.repeat(draw.normal(size=(8, 16)), 200, 0) * 100 + draw.normal(size=(1600, 16)) * 5).astype(np.int64)
    tree = H.VectorTree(data[::3])
    leaves, ranges = tree.place(data)
    for subtree, (low, high, short, long) in ranges.items():
        tree.low[subtree, : len(low)], tree.high[subtree, : len(high)] = low, high
        tree.shortest[subtree], tree.longest[subtree] = short, long
    scores = H.products(data[:50], data)
    least, most = scores.max(1) * 0.9, scores.max(1) * 1.0
    found = tree.reachable(data[:50], least, most)
    inside = (scores >= least[:, None]) & (scores <= most[:, None])
    assert all(found[q, leaves[x]] for q, x in np.argwhere(inside))
    assert found[:, np.unique(leaves)].mean() < 0.5
