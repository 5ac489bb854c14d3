"""Clusters of small vectors made up here, against the same rounds in numpy."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from marquee.llm.centroids import LARGEST, cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def in_numpy(rows, k, rounds, seed):
    def usable(v):
        return v is not None and len(v) == 3 and all(x is not None and math.isfinite(x) for x in v)

    kept = [(i, [max(-LARGEST, min(LARGEST, math.floor(16 * float(np.float32(x))))) for x in v]) for i, v, _ in rows if usable(v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    points, centres = np.array([v for _, v in kept]), np.array([v for _, v in order[:k]])

    def distances():
        return ((points[:, None] - centres[None]) ** 2).sum(2)

    for _ in range(rounds):
        near = distances().argmin(1)
        centres = np.array([points[near == c].sum(0) // (near == c).sum() if (near == c).any() else centres[c] for c in range(len(centres))])
    near, d = distances().argmin(1), distances().min(1)
    return sorted((str(i), int(c), int(x), int(d[near == c].sum()), int(d.sum()), tuple(map(int, centres[c])))
                  for (i, _), c, x in zip(kept, near, d))


def found(df):
    return sorted((str(r.vec_id), r.cluster, r.distance, r.cluster_inertia, r.inertia, tuple(r.centroid)) for r in df.collect())


def test_equals_numpy_with_odd_rows(spark):
    pick = random.Random(5)
    rows = [(i, [pick.gauss(i % 4, 0.6) for _ in range(3)], "taken name") for i in range(150)]
    rows += rows[:10] + [(None, [1.0, 1.0, 1.0], None), (200, None, ""), (201, [1.0, None, 0.0], ""), (202, [1.0, math.nan, 0.0], ""),
                         (203, [1.0, math.inf, 0.0], ""), (204, [1.0, 2.0], ""), (205, [], ""), (206, [3e30, -3e30, 0.0], "")]
    got = cluster_vectors(spark.createDataFrame(rows, SCHEMA), k=5, rounds=4, dimensions=3, scale=16, seed=9)
    assert found(got) == in_numpy(rows, 5, 4, 9)


def test_few_vectors_and_none(spark):
    two = [(1, [0.0, 0.0, 0.0], None), (2, [4.0, 0.0, 0.0], None)]
    got = cluster_vectors(spark.createDataFrame(two, SCHEMA), k=5, rounds=2, dimensions=3, scale=1)
    assert sorted((r.vec_id, r.distance) for r in got.collect()) == [(1, 0), (2, 0)]
    assert cluster_vectors(spark.createDataFrame([], SCHEMA), dimensions=3).collect() == []
