"""Clusters over bit planes against plain integer k-means."""

import hashlib
import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from regulars.llm import plane_clusters

SCHEMA = "vec_id long, embedding array<float>, planes string, norm string, cluster string"


def plain(rows, k, rounds, seed=3):
    """vec_id to (cluster, distance, cluster_inertia, inertia, centroid), in Python's integers."""
    vectors = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    first = sorted(vectors, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in first[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in vectors:
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[j]) for x in zip(*groups[j])] if j in groups else c for j, c in enumerate(centroids)]
    found = [(i, *nearest(v)) for i, v in vectors]
    total = sum(d for _, d, _ in found)
    return sorted((i, c, d, sum(e for _, e, b in found if b == c), total, centroids[c]) for i, d, c in found)


@given(st.lists(st.lists(st.integers(-(2**20), 2**20), min_size=64, max_size=64), min_size=1, max_size=4))
def test_planes_keep_vectors_and_products(vectors):
    values = np.array(vectors, np.int64)
    planes = plane_clusters.to_planes(values)
    assert (plane_clusters.from_planes(planes) == values).all()
    small = plane_clusters.to_planes(values % 7 - 3)
    assert (plane_clusters.dots(planes, small) == values @ (values % 7 - 3).T).all()


def test_clusters_match_plain_integers(spark, tmp_path):
    dice = np.random.default_rng(5)
    rows = [(i, np.float32(dice.normal(i % 5, 0.4, 64)).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(200)] + [(5, rows[5][1]), (2000, [90_000.0] * 64), (2001, [-90_000.5] * 64)]
    unusable = [(3000, None), (3001, []), (3002, [1.0] * 63), (3003, [None] * 64), (3004, [float("nan")] * 64), (3005, [float("inf")] + [0.0] * 63),
                (3006, [3e38] * 64)]
    table = spark.createDataFrame([(*r, "x", "x", "x") for r in rows + unusable], SCHEMA).repartition(5)
    found = plane_clusters.cluster(table, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in found) == plain(rows, 8, 10)


@pytest.mark.parametrize("rows", [[], [(1, [0.5] * 64)], [(None, [0.5] * 64), (2, [0.25] * 64)]])
def test_few_vectors_are_their_own_clusters(spark, tmp_path, rows):
    table = spark.createDataFrame([(*r, "x", "x", "x") for r in rows], SCHEMA)
    found = plane_clusters.cluster(table, str(tmp_path)).collect()
    assert len(found) == len(rows) and all(r.distance == 0 for r in found) and len({r.cluster for r in found}) == len(rows)
