"""Near-duplicate embeddings by binary codes and multi-index Hamming tables.

Iterative quantisation learns rotations that turn vectors into balanced binary codes: starting
from a random rotation of the principal axes, signs and rotation are fitted to each other in
turn. The codes are cut into pieces of 16 bits, one table each. Vectors with equal labels whose
codes differ in at most one bit of some piece are candidates, and their cosine is then taken from
the original vectors, in double precision.

Vectors that share a direction lie close together once it is taken away, and pairs at the least
cosine then differ in more bits. So the number of tables is chosen from the recall measured on the
sample: each sampled vector is turned towards another until their cosine is the least one, and
tables are added until ``LEAST_RECALL`` of these pairs are found.

Rotations are fitted to at most ``SAMPLE_ROWS`` vectors of each length; every vector is indexed.
Equal vectors are one node, so thousands of copies are compared once.

Defined results: vectors that are null, empty, zero or hold null or non-finite components, and
those with a null label, are linked with nothing; vectors are compared with ones of their own length.
Rows with a null id count as links but name no component; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType, LongType

from towerlens.llm.components import connected_components
from towerlens.llm.tables import read_corpus, stored

LEAST_COSINE = 0.93
PIECE_BITS, TABLES = 16, 8
SAMPLE_ROWS, FITTING_ROUNDS = 20_000, 30
# Share of sampled pairs at the least cosine that the tables must find, and the most tables that are
# tried for it. A pair needs 180 tables for that recall if its codes agree in two bits of three.
LEAST_RECALL, MOST_TABLES = 0.97, 180


def fit_projection(sample: np.ndarray, bits: int = PIECE_BITS * TABLES) -> tuple[np.ndarray, np.ndarray]:
    """(mean, projection): the signs of ``(vector - mean) @ projection`` are its code. As a
    rotation gives one bit for each dimension, several are learned from different starts."""
    mean = sample.mean(0)
    centred, random = sample - mean, np.random.default_rng(5)
    axes = np.linalg.svd(centred.T @ centred)[0]
    along, columns = centred @ axes, []
    for _ in range(-(-bits // sample.shape[1])):
        rotation = np.linalg.qr(random.normal(size=axes.shape))[0]
        for _ in range(FITTING_ROUNDS):
            left, _, right = np.linalg.svd(along.T @ np.where(along @ rotation >= 0, 1.0, -1.0))
            rotation = left @ right
        columns.append(axes @ rotation)
    return mean, np.concatenate(columns, 1)[:, :bits]


def codes_of(unit: np.ndarray, mean: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """The pieces of each vector's code as whole numbers."""
    # Rounded, so that equal directions have equal codes even where nothing else is left of them.
    bits = np.round((unit - mean) @ projection, 9) >= 0
    return bits.reshape(len(unit), -1, PIECE_BITS) @ (1 << np.arange(PIECE_BITS))


def fit_tables(sample: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``fit_projection`` with as many tables as the least recall takes."""
    random, tables = np.random.default_rng(7), TABLES
    start = sample[random.integers(len(sample), size=2_000)]
    towards = sample[random.integers(len(sample), size=2_000)]
    aside = towards - np.einsum("ij,ij->i", towards, start)[:, None] * start
    size = np.linalg.norm(aside, axis=1, keepdims=True)
    end = np.where(size > 1e-6, LEAST_COSINE * start + (1 - LEAST_COSINE**2) ** 0.5 * aside / np.maximum(size, 1e-6), start)
    while True:
        mean, projection = fit_projection(sample, PIECE_BITS * tables)
        apart = codes_of(start, mean, projection) ^ codes_of(end, mean, projection)
        found = (apart & (apart - 1)) == 0
        if found.any(1).mean() >= LEAST_RECALL or tables == MOST_TABLES:
            return mean, projection
        # What one table finds tells how many are needed.
        missed = np.clip(1 - found.mean(), 1e-9, 1 - 1e-9)
        tables = min(MOST_TABLES, max(2 * tables, int(np.log(1 - LEAST_RECALL) / np.log(missed)) + 1))


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors).astype(float)
    rows /= np.abs(rows).max(1, keepdims=True)  # so that squares stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@pandas_udf(DoubleType())
def cosine(a: pd.Series, b: pd.Series) -> pd.Series:
    """Of pairs of vectors; the two of a pair have one length, but pairs may differ in it."""
    if not len(a):
        return pd.Series([], dtype=float)
    sizes = a.map(len).to_numpy()
    starts = np.cumsum(sizes) - sizes

    def unit(vectors: pd.Series) -> np.ndarray:
        flat = np.concatenate(vectors.to_numpy()).astype(float)
        flat /= np.repeat(np.maximum.reduceat(np.abs(flat), starts), sizes)
        return flat / np.repeat(np.sqrt(np.add.reduceat(flat**2, starts)), sizes)

    return pd.Series(np.add.reduceat(unit(a) * unit(b), starts))


def duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per vector: id, n_links (other vectors linked with it directly) and component_id,
    the least id that links lead to."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = F.coalesce(F.col("label").isNotNull() & finite, F.lit(False))
    noded = stored(rows.withColumn("node", F.when(usable, F.xxhash64("label", "vector"))), "vectors")
    nodes = noded.where("node is not null").groupBy("node").agg(F.first("label").alias("label"), F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies"))
    nodes = stored(nodes, "vector-nodes")

    # One fitted model for each length; there are as many lengths as there were embedding models.
    models = {}
    for (length,) in nodes.select(F.size("vector")).distinct().collect():
        of_length = nodes.where(F.size("vector") == length)
        sample = of_length.orderBy(F.xxhash64("node"), "node").limit(SAMPLE_ROWS).select("vector").toPandas()["vector"]
        models[length] = fit_tables(_unit(sample))

    @pandas_udf(ArrayType(LongType()))
    def pieces(vectors: pd.Series) -> pd.Series:
        found, lengths = pd.Series([None] * len(vectors), dtype=object), vectors.map(len)
        for length in lengths.unique():
            codes = codes_of(_unit(vectors[lengths == length]), *models[length])
            # Pieces of different tables and lengths never meet.
            tables = np.arange(codes.shape[1]) + length * MOST_TABLES
            found[lengths == length] = pd.Series(list(codes + (tables << PIECE_BITS)), index=found.index[lengths == length])
        return found

    coded = nodes.select("node", "label", F.explode(pieces("vector")).alias("piece"))
    flips = F.array(F.lit(0), *[F.lit(1 << bit) for bit in range(PIECE_BITS)])
    near = F.transform(flips, lambda flip: F.col("piece").bitwiseXOR(flip.cast("bigint")))
    probes = coded.select(F.col("node").alias("b"), "label", F.explode(near).alias("piece"))
    # Both sides are far larger than Spark expects, as their rows are made by ``explode``: don't broadcast.
    pairs = coded.withColumnRenamed("node", "a").join(probes.hint("merge"), ["label", "piece"]).where("a < b").select("a", "b").distinct()
    first, second = (nodes.select(F.col("node").alias(name), F.col("vector").alias(f"vector_{name}")) for name in "ab")
    links = stored(pairs.join(first, "a").join(second, "b").where(cosine("vector_a", "vector_b") >= LEAST_COSINE).select("a", "b"), "vector-links")

    copies = nodes.select(F.col("node").alias("b"), "copies")
    linked = links.union(links.select("b", "a")).join(copies, "b").groupBy(F.col("a").alias("node")).agg(F.sum("copies").alias("others"))
    grouped = (
        noded.select("id", "node")
        .join(nodes.select("node", "copies"), "node", "left")
        .join(linked, "node", "left")
        .join(connected_components(links), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    least = grouped.where("component is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    n_links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("others", F.lit(0))
    return grouped.join(least, "component", "left").select("id", n_links.alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def duplicates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The links and the group of each embedding, and whether it is kept."""
    groups = duplicate_vectors(read_corpus(spark, tables_dir, "embeddings"))
    return groups.select(F.col("id").alias("vec_id"), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
