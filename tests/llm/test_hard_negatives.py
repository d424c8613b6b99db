import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import hard_negatives as H

VECTORS = "vec_id long, embedding array<float>, label int"


def plain_negatives(rows, chosen):
    """Score every row against every anchor."""
    usable = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows
              if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for i, v, label in usable:
        if not chosen(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in usable)
        for positive, j, _ in [s for s in scored if s[2] == label and s[1] != i][:5]:
            inside = [s for s in scored if s[2] != label and 30 * -positive <= 100 * -s[0] <= 90 * -positive]
            out |= {(i, j, rank, k, -positive, -score) for rank, (score, k, _) in enumerate(inside[:10], 1)}
    return out


def clustered(rng, n, width, clusters):
    centres = rng.normal(size=(clusters, width))
    points = centres[rng.integers(clusters, size=n)] + 0.1 * rng.normal(size=(n, width))
    return points * rng.uniform(0.5, 2, size=(n, 1))


@pytest.mark.parametrize("width, clusters", [(4, 12), (24, 3)])
def test_matches_scoring_every_row(spark, monkeypatch, width, clusters):
    monkeypatch.setattr(H, "SHARD_ROWS", (300, 300))
    rng = np.random.default_rng(width)
    vectors = clustered(rng, 1000, width, clusters).tolist()
    vectors[100:140] = [vectors[100]] * 40  # ties
    rows = [(i, v, int(rng.integers(3))) for i, v in enumerate(vectors)]
    rows += [(2000, None, 1), (2020, [1.0, None], 1), (2040, [math.nan, 1.0], 0), (2060, [math.inf], 0), (2080, [1.0], None),
             (None, [1.0], 1), (2100, [], 1), (2120, [0.5], 2), (2140, [0.0] * width, 2)]
    docs = spark.createDataFrame(rows, VECTORS).selectExpr("*", "1 AS shard", "2 AS vector", "3 AS positives")
    got = [tuple(r) for r in H.hard_negatives(docs, F.col("vec_id") % 20 == 0).collect()]
    want = plain_negatives(rows, lambda i: i % 20 == 0)
    assert set(got) == want and len(got) == len(want) > 1000


def test_the_tree_skips_rows_outside_the_window():
    rng = np.random.default_rng(3)
    vectors = np.floor(256 * clustered(rng, 20000, 6, 40))
    tree = H.CoverTree(np.arange(20000), np.zeros(20000, dtype=np.int64), vectors)
    assert len(tree.levels) > 2
    seen = []
    tree.vectors = tree.vectors.view(type("Counted", (np.ndarray,), {"__matmul__": lambda a, b: (seen.append(len(a)), np.asarray(a) @ b)[1]}))
    query = vectors[5]
    (scores, ids), = tree.search(query, np.ones(20000, dtype=bool), np.array([-np.inf]), np.array([np.inf]), 10)
    every = vectors @ query
    assert scores.tolist() == sorted(every, reverse=True)[:10] and (every[ids] == scores).all()
    assert sum(seen) < 10000


def test_repeated_ids_and_empty_table(spark):
    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [1.0, 0.5], 1), (2, [0.5, 0.5], 2), (2, [0.5, 0.5], 2)]
    got = sorted(tuple(r) for r in H.hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 0).collect())
    assert got == [(0, 1, 1, 2, 65536, 32768), (0, 1, 2, 2, 65536, 32768)]
    assert H.hard_negatives(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0
