"""Neighbours found through buckets compared with a comparison of all pairs."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from flyby.llm import neighbours


def near(df, k: int = 20, step: int = 20) -> dict[int, list[tuple[int, float]]]:
    found = defaultdict(list)
    rows = neighbours.nearest_neighbours(df, F.col("vec_id") % step == 0, k).collect()
    for row in sorted(rows, key=lambda r: r["rank"]):
        found[row.query_id].append((row.vec_id, row.score))
        assert row["rank"] == len(found[row.query_id])
    return found


def exact(vectors: dict[int, np.ndarray], k: int, step: int) -> dict[int, list[tuple[int, float]]]:
    return {q: sorted(((i, float(v @ vectors[q])) for i, v in vectors.items() if i != q), key=lambda x: (-x[1], x[0]))[:k]
            for q in vectors if q % step == 0}


@pytest.mark.parametrize("clusters", [0, 30])
def test_recall(spark, clusters):
    """Vectors of different lengths, spread evenly or in clusters."""
    random = np.random.default_rng(1)
    vectors = random.standard_normal((3000, 24))
    if clusters:
        vectors = vectors[random.integers(clusters, size=3000)] + vectors / 5
    vectors *= random.uniform(0.5, 1, (3000, 1))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found, best = near(df), exact(dict(enumerate(vectors)), 20, 20)
    assert {q: len(x) for q, x in found.items()} == dict.fromkeys(best, 20)
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in best[q]}) for q in best)
    assert hits >= 0.9 * 20 * len(best)
    for q in best:
        assert all(score == pytest.approx(vectors[i] @ vectors[q]) for i, score in found[q])


def test_odd_vectors(spark):
    """Copies, ties, unusable vectors, a missing id, other lengths, and fewer rows than asked for."""
    rows = [(i, [1.0, 0.0]) for i in range(40)] + [(40, [0.0, 2.0]), (41, [0.0, -1.0]), (60, None), (61, [0.0, 0.0]), (62, []),
            (80, [float("nan"), 1.0]), (81, [None, 1.0]), (None, [1.0, 0.0]), (100, [1.0, 2.0, 3.0]), (101, [1.0, 0.0, 0.0])]
    df = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<double>, score string").repartition(3)
    found = near(df, k=5)
    assert found.keys() == {0, 20, 40, 100}
    assert found[0] == [(i, 1.0) for i in range(1, 6)]
    assert found[20] == [(i, 1.0) for i in range(5)]
    assert found[40] == [(i, 0.0) for i in range(5)]
    assert found[100] == [(101, 1.0)]
    assert len(near(df, k=60)[0]) == 41
    assert near(df.limit(0)) == {} and near(df.where("vec_id = 1")) == {}
