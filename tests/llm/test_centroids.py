"""Clusters against a plain loop in whole numbers, over small invented vectors."""

from hashlib import sha256
from math import floor, inf, isfinite, nan

import numpy as np
from pyspark.sql import functions as F

from ordercraft.llm.centroids import cluster, nearest

COLUMNS = "vec_id long, embedding array<float>, cluster string"


def plain(rows, k=8, rounds=10):
    kept = [(i, [floor(1024 * float(np.float32(x))) for x in v]) for i, v, _ in rows
            if v is not None and len(v) == 64 and all(x is not None and isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: sha256(f"3:{r[0]}".encode()).hexdigest())[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for (_, v), (_, n) in zip(kept, assign()):
            members[n].append(v)
        centroids = [[sum(c) // len(own) for c in zip(*own)] if own else old for own, old in zip(members, centroids)]
    last = assign()
    inertia = [sum(d for d, m in last if m == n) for n in range(len(centroids))]
    hashes = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, n, d, inertia[n], sum(inertia), hashes[n]) for (i, _), (d, n) in zip(kept, last))


def test_clusters_equal_plain_loop(spark):
    r = np.random.default_rng(4)
    centres = r.normal(size=(5, 64))
    rows = [(i, (centres[i % 5] + r.normal(scale=0.4, size=64)).astype(float).tolist(), "x") for i in range(300)]
    rows += [(400 + i, [0.25] * 64, None) for i in range(60)]
    rows += [(500, None, "x"), (501, [], "x"), (502, [1.0] * 63, "x"), (503, [nan] + [0.0] * 63, "x"), (504, [inf] + [0.0] * 63, "x"),
             (505, [None] + [0.0] * 63, "x"), (506, [0.0] * 64, "x"), (506, [0.0] * 64, "x")]
    found = cluster(spark.createDataFrame(rows, COLUMNS).repartition(6))
    assert sorted(map(tuple, found.collect())) == plain(rows)


def test_few_vectors_and_none(spark):
    rows = [(i, [float(i)] * 64, None) for i in range(3)]
    docs = spark.createDataFrame(rows, COLUMNS)
    assert sorted(map(tuple, cluster(docs).collect())) == plain(rows)
    assert cluster(docs.where(F.lit(False))).count() == 0


def test_search_is_exact_on_ties_and_large_values():
    r = np.random.default_rng(9)
    for scale in (2, 50, 1 << 27):
        x, c = r.integers(-scale, scale + 1, (500, 64)), r.integers(-scale, scale + 1, (9, 64))
        c[7], x[:9], x[9:20] = c[2], c, 0
        exact = ((x[:, None].astype(object) - c[None]) ** 2).sum(axis=2)
        number, distance = nearest(x, c)
        assert distance.tolist() == exact.min(axis=1).tolist()
        assert number.tolist() == [int(np.argmin(row)) for row in exact]
