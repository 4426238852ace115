"""Clustering of vectors against the same steps in plain Python."""

import hashlib
import math

import numpy as np
import pytest

from marketlens.llm import clustering

SCHEMA = "vec_id bigint, embedding array<float>, label int, cluster string"


def plain_clusters(rows, k, rounds):
    kept = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v, *_ in rows
            if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest()))
    centroids = [v for _, v in order[:k]]

    def assign():
        found = []
        for _, v in kept:
            distances = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            found.append((distances.index(min(distances)), min(distances)))
        return found

    for _ in range(rounds):
        owners = [c for c, _ in assign()]
        for c in range(len(centroids)):
            mine = [v for (_, v), own in zip(kept, owners) if own == c]
            if mine:
                centroids[c] = [sum(x) // len(mine) for x in zip(*mine)]
    final = assign()
    inertia = [sum(d for c, d in final if c == own) for own in range(len(centroids))]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, inertia[c], sum(inertia), names[c]) for (i, _), (c, d) in zip(kept, final))


def vectors(n, spread=0.3):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 64))
    return [(i, (centres[i % 5] + spread * rng.normal(size=64)).tolist(), 1, "x") for i in range(n)]


def test_clusters_agree_with_plain_python(spark):
    rows = vectors(300)
    odd = [[0.1] * 63, [0.1] * 65, [], None, [math.nan] + [0.0] * 63, [math.inf] + [0.0] * 63, [None] + [0.0] * 63]
    rows += [(1000 + i, v, None, None) for i, v in enumerate(odd)]
    # Wide values, zeros, and a repeated row.
    rows += [(2000, [900.0, -900.0] * 32, 1, "x"), (2001, [0.0] * 64, 1, "x"), (7, rows[7][1], 1, "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    expected = plain_clusters(rows, 16, 3)
    for partitions in (1, 7):
        assert sorted(map(tuple, clustering.cluster(table.repartition(partitions)).collect())) == expected


def test_few_equal_or_no_vectors(spark):
    rows = [(i, [0.5] * 64, 1, "x") for i in range(4)]
    found = clustering.cluster(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in found) == [(i, 0, 0) for i in range(4)]
    assert clustering.cluster(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("size", [1, 60, 10**6])
def test_dot_products_are_exact(size):
    rng = np.random.default_rng(size)
    a, b = rng.integers(-size, size + 1, (2, 20, 64))
    assert (clustering.dot(clustering.pack(a), clustering.pack(b)) == (a * b).sum(axis=1)).all()
    assert (clustering.component_sums(clustering.pack(a)) == a.sum(axis=0)).all()
