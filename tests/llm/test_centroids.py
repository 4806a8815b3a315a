import hashlib
import math
import random

import pytest

from oalake.llm.centroids import clustered


def expected(rows):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v, *_ in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) and abs(x) < 131072 for x in v)]
    order = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:8]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(10):
        groups = [[] for _ in centroids]
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    found = [(i, *reversed(nearest(v))) for i, v in kept]
    inertia = [sum(d for _, k, d in found if k == c) for c in range(8)]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((i, k, d, inertia[k], sum(inertia), names[k]) for i, k, d in found), key=str)


def table(spark, rows):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<double>, cluster string, file int")


def found(embeddings):
    return sorted(map(tuple, clustered(embeddings).collect()), key=str)


@pytest.mark.parametrize("spread", [0.02, 0.3])
def test_clusters_match_brute_force(spark, spread):
    draw = random.Random(7)
    middles = [[draw.gauss(0, 0.1) for _ in range(64)] for _ in range(10)]
    rows = [(i, [draw.gauss(m, spread) for m in draw.choice(middles)]) for i in range(600)]
    assert found(table(spark, rows)) == expected(rows)


def test_odd_vectors(spark):
    draw = random.Random(8)
    plain = [[round(draw.random(), 1)] * 64 for _ in range(12)]
    rows = [(i, v) for i, v in enumerate(plain)] + [(3, plain[3]), (3, plain[3]), (None, plain[4]), (None, [0.5] * 63 + [-2.0])]
    rows += [(50, None), (51, []), (52, [0.1] * 63), (53, [0.1] * 65), (54, [0.1] * 63 + [None]), (55, [float("nan")] * 64),
             (56, [math.inf] + [0.1] * 63), (57, [1e30] * 64), (58, [131071.9] + [-131071.9] * 63), (59, [-1e-9] * 64)]
    assert found(table(spark, rows)) == expected(rows)


def test_fewer_vectors_than_clusters(spark):
    rows = [(1, [0.25] * 64), (2, [0.25] * 64), (3, [0.5] * 64)]
    assert {(r.vec_id, r.distance) for r in clustered(table(spark, rows)).collect()} == {(1, 0), (2, 0), (3, 0)}


def test_empty_table(spark):
    assert found(table(spark, [])) == []
