"""Clusters and hard negatives against brute-force versions, on vectors that are made up here."""

import hashlib
import math
import random

import numpy as np
import pytest

from clickscore.llm import centroids, hard_negatives
from clickscore.llm.vectors import product, whole

VECTORS = "vec_id long, embedding array<double>, label string, cluster string, distance int"


def made_up(count, size, spread=1.0, seed=4):
    """Vectors around a few centres, some of them repeated or with equal scores."""
    draw = random.Random(seed)
    centres = [[draw.gauss(0, spread) for _ in range(size)] for _ in range(5)]
    rows = []
    for i in range(count):
        kind = draw.randrange(5)
        vector = [round(x + draw.gauss(0, 0.4), 1) for x in centres[kind]]
        rows.append((i, rows[-1][1] if i % 9 == 8 else vector, f"l{(kind + (i % 4 == 0)) % 5}", "x", 1))
    return rows


def odd_rows(size):
    """Null, empty, short and non-finite vectors, and a null label."""
    return [(900, None, "l1", "x", 1), (901, [], "l1", "x", 1), (902, [1.0] * (size - 1), "l1", "x", 1),
            (903, [math.nan] + [1.0] * (size - 1), "l1", "x", 1), (904, [math.inf] + [1.0] * (size - 1), "l1", "x", 1),
            (905, [None] + [1.0] * (size - 1), "l1", "x", 1)]


def brute_clusters(rows, clusters, rounds, size, scale):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v, *_ in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]
    middle = [v for _, v in first]
    for last in [False] * rounds + [True]:
        distance = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in middle] for _, v in kept]
        nearest = [d.index(min(d)) for d in distance]
        if not last:
            for c in range(len(middle)):
                own = [v for (_, v), n in zip(kept, nearest) if n == c]
                middle[c] = [sum(x) // len(own) for x in zip(*own)] if own else middle[c]
    inertia = [sum(min(d) for d, n in zip(distance, nearest) if n == c) for c in range(len(middle))]
    return sorted((i, n, min(d), inertia[n], sum(inertia), middle[n]) for (i, _), d, n in zip(kept, distance, nearest))


@pytest.mark.parametrize("clusters,rounds", [(8, 3), (3, 6), (40, 1), (5, 0)])
def test_clusters_equal_brute_force(spark, clusters, rounds):
    rows = made_up(300, 6) + odd_rows(6) + made_up(1, 6, seed=8)
    found = centroids.cluster_vectors(spark.createDataFrame(rows, VECTORS).repartition(5), clusters, rounds, size=6)
    assert sorted(tuple(r) for r in found.collect()) == brute_clusters(rows, clusters, rounds, 6, 64)


def test_fewer_vectors_than_clusters_and_none(spark):
    rows = made_up(3, 6)
    found = centroids.cluster_vectors(spark.createDataFrame(rows, VECTORS), size=6)
    assert sorted(tuple(r) for r in found.collect()) == brute_clusters(rows, 16, 3, 6, 64)
    assert centroids.cluster_vectors(spark.createDataFrame(odd_rows(6), VECTORS), size=6).count() == 0


def test_bounds_leave_most_vectors_settled():
    """After small moves only few vectors look at all centroids again, and no nearer centroid is missed."""
    draw = np.random.default_rng(2)
    middle = draw.integers(-500, 500, (12, 8))
    vectors = middle[draw.integers(0, 12, 4000)] + draw.integers(-60, 60, (4000, 8))
    first = centroids.squared_distances(vectors, middle)
    history = [middle, middle + draw.integers(-30, 30, middle.shape), middle + draw.integers(-9, 9, middle.shape)]
    left = centroids.unsettled(vectors, first.argmin(axis=1), np.zeros(4000, int), np.sqrt(first).astype(np.float32), history)
    changed = np.flatnonzero(first.argmin(axis=1) != centroids.squared_distances(vectors, history[-1]).argmin(axis=1))
    assert set(changed) <= set(left) and len(left) < 800


def brute_negatives(rows, anchors, positives=5, negatives=10, scale=256):
    usable = [(i, [math.floor(scale * x) for x in v], label) for i, v, label, *_ in rows
              if v and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for a, own, kind in {(i, tuple(v), label) for i, v, label in usable if i in anchors}:
        scored = sorted((-sum(x * y for x, y in zip(own, v)), i, label) for i, v, label in usable if len(v) == len(own))
        for score, positive, _ in [s for s in scored if s[2] == kind and s[1] != a][:positives]:
            hard = [s for s in scored if s[2] != kind and -30 * score <= -100 * s[0] <= -90 * score][:negatives]
            found += [(a, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(hard, 1)]
    return sorted(found)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    rows = made_up(400, 20, spread=0.5) + odd_rows(20) + [(906, [0.5] * 20, None, "x", 1), (907, [0.0] * 20, "l2", "x", 1), (908, [-0.5] * 7, "l3", "x", 1)]
    docs = spark.createDataFrame(rows, VECTORS).repartition(4)
    anchors = docs.where("vec_id % 20 = 0 or vec_id > 899")
    chosen = {r[0] for r in rows if r[0] % 20 == 0 or r[0] > 899}
    expected = brute_negatives(rows, chosen)
    assert len(expected) > 300
    assert sorted(tuple(r) for r in hard_negatives.hard_negatives(docs, anchors).collect()) == expected
    monkeypatch.setattr(hard_negatives, "MOST_ANCHORS", 16)
    assert sorted(tuple(r) for r in hard_negatives.hard_negatives(docs, anchors.union(anchors)).collect()) == expected


def test_no_anchors_or_no_rows(spark):
    docs = spark.createDataFrame(made_up(30, 5), VECTORS)
    assert hard_negatives.hard_negatives(docs, docs.limit(0)).count() == 0
    assert hard_negatives.hard_negatives(docs.limit(0), docs).count() == 0


def test_products_of_large_numbers_are_exact():
    a, b = np.array([[1 << 30, 3]]), np.array([[(1 << 30) + 1], [7]])
    assert product(a, b).tolist() == [[(1 << 60) + (1 << 30) + 21]]
    with pytest.raises(ValueError, match="too large"):
        whole(np.array([[1e30]]), 64)
