"""Centroid clustering against a plain version in whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from towerlens.llm import centroids


def plain_clusters(rows, clusters, rounds):
    vectors = {i: [math.floor(64 * x) for x in v] for i, v in rows}
    first = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]
    middle = [vectors[i] for i in first]

    def distance(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))

    def nearest(v):
        return min(range(len(middle)), key=lambda c: (distance(v, middle[c]), c))

    for _ in range(rounds):
        members = {c: [] for c in range(len(middle))}
        for v in vectors.values():
            members[nearest(v)].append(v)
        middle = [[sum(x) // len(m) for x in zip(*m, strict=True)] if m else middle[c] for c, m in members.items()]
    return {i: (nearest(v), distance(v, middle[nearest(v)])) for i, v in vectors.items()}, middle


def test_clusters_match_a_plain_version(spark):
    chance = random.Random(2)
    # Coarse values, so that many vectors lie halfway between two centroids.
    rows = [(i, [chance.choice([-0.5, 0.0, 0.25, 0.5]) for _ in range(64)] if i % 3 else [float(i % 5), *[0.0] * 63]) for i in range(400)]
    odd = [(900, None), (901, []), (902, [1.0] * 63), (903, [math.nan] * 64), (904, [None] * 64), (905, [math.inf] * 64)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id bigint, embedding array<double>, cluster string")
    assigned, middle = centroids.cluster_vectors(vectors)
    expected, expected_middle = plain_clusters(rows, centroids.CLUSTERS, centroids.ROUNDS)
    assert {r["id"]: (r["cluster"], r["distance"]) for r in assigned.collect()} == expected
    assert middle.tolist() == expected_middle


def test_ties_go_to_the_smaller_number():
    middle = np.array([[4, 0], [0, 0], [2, 2], [0, 0]])
    assert centroids.nearest_centroids(np.array([[2, 0], [0, 0], [1, 1], [9, 9]]), middle).tolist() == [0, 1, 1, 2]


def test_few_and_no_vectors(spark):
    rows = [(1, [0.5] * 64), (1, [0.5] * 64), (None, [0.1] * 64)]
    assigned, middle = centroids.cluster_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"))
    assert assigned.count() == 3 and len(middle) == 3 and {r["distance"] for r in assigned.collect()} == {0}
    assert centroids.cluster_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>"))[0].count() == 0
