"""Clustering vectors around centroids, in whole numbers and therefore exactly repeatable.

Components are scaled and floored to integers, so sums, means and distances are exact whatever the
order in which Spark adds them up. The nearest centroid is found by a tournament: the plane halfway
between two centroids has an integer normal and threshold, computed once for every pair, and a
vector's side of it tells which of the two is nearer. ``k - 1`` such sign tests eliminate all
losers; a vector on the plane stays with the smaller number. Only the winner's distance is computed.

A round sends one row for each centroid from every task: the number of vectors and their sum.

Defined results: vectors of another length than ``length`` and those that are null or hold null or
non-finite components are left out, as are ones with a component beyond ``LARGEST``, whose distances
no 64-bit number holds. Repeated rows count each time; rows with a null id are clustered like others;
other columns are ignored. With fewer vectors than ``k`` there are as many centroids as vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlens.llm.tables import read_corpus, stored

CLUSTERS, ROUNDS, LENGTH, SCALE = 16, 3, 64, 64
LARGEST = 1 << 20
# Vectors compared at once, few enough for the processor's cache.
BLOCK = 2_000


def bisectors(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(normals, thresholds) of all pairs: x is nearer to j than to i if x @ normals[i, j] is more
    than thresholds[i, j], and halfway between them if it is equal."""
    squares = (centroids**2).sum(1)
    return 2 * (centroids[None] - centroids[:, None]), squares[None] - squares[:, None]


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The number of the nearest centroid of each vector, the smallest of several."""
    normals, thresholds = bisectors(centroids)
    winner = np.zeros(len(vectors), np.int64)
    for start in range(0, len(vectors), BLOCK):
        block, best = vectors[start : start + BLOCK], winner[start : start + BLOCK]
        for rival in range(1, len(centroids)):
            side = np.einsum("ij,ij->i", block, normals[best, rival]) - thresholds[best, rival]
            best[side > 0] = rival
    return winner


def _summed(centroids: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A function that gives each centroid's number of vectors and their sum in one task."""

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for batch in batches:
            if len(batch):
                vectors = np.stack(batch["vector"])
                winner = nearest_centroids(vectors, centroids)
                counts += np.bincount(winner, minlength=len(centroids))
                np.add.at(sums, winner, vectors)
        yield pd.DataFrame({"cluster": np.arange(len(centroids)), "n": counts, "sums": list(sums)})[counts > 0]

    return summed


def _assigned(centroids: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def assigned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                vectors = np.stack(batch["vector"])
                winner = nearest_centroids(vectors, centroids)
                distance = ((vectors - centroids[winner]) ** 2).sum(1)
                yield pd.DataFrame({"id": batch["id"], "cluster": winner, "distance": distance})

    return assigned


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, length: int = LENGTH, scale: int = SCALE) -> DataFrame:
    """(id, vector): the usable vectors with each component x as floor(scale * x)."""
    components = F.col(vector_col).cast("array<double>")
    usable = (F.size(components) == length) & F.forall(components, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST))
    whole = F.transform(components, lambda x: F.floor(x * scale).cast("bigint"))
    return vectors.where(usable).select(F.col(id_col).alias("id"), whole.alias("vector"))


def cluster_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 1
) -> tuple[DataFrame, np.ndarray]:
    """(assignments, centroids): one row (id, cluster, distance) for each usable vector, with its
    squared distance, and the centroids as whole numbers.

    The first centroids are the vectors whose ``seed:id`` has the smallest SHA-256; an empty
    cluster keeps its centroid.
    """
    whole = stored(whole_vectors(vectors, id_col, vector_col), "whole-vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = whole.orderBy(draw, "vector").limit(clusters).select("vector").collect()
    centroids = np.array([row["vector"] for row in first], np.int64)
    for _ in range(rounds if len(first) else 0):
        sums = whole.select("vector").mapInPandas(_summed(centroids), "cluster int, n bigint, sums array<bigint>")
        # Exact beyond 64 bits, as very many vectors are added up.
        totals = [F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(centroids.shape[1])]
        for cluster, n, *total in sums.groupBy("cluster").agg(F.sum("n"), *totals).collect():
            centroids[cluster] = [int(s) // n for s in total]
    return whole.mapInPandas(_assigned(centroids), "id bigint, cluster int, distance bigint"), centroids


def clusters_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of each embedding, how tight it is, and a digest of its centroid."""
    assigned, centroids = cluster_vectors(read_corpus(spark, tables_dir, "embeddings"))
    assigned = stored(assigned, "vector-clusters")
    sums = {row["cluster"]: row["inertia"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest() for centroid in centroids]
    rows = [(cluster, inertia, sum(sums.values()), digests[cluster]) for cluster, inertia in sums.items()]
    # One row for each centroid.
    facts = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
