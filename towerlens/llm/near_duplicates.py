"""Near-duplicate documents by min-max hashing of their word shingles.

A document's set holds its distinct runs of five words. Each of ``PERMUTATIONS`` random
permutations gives two signature values, the set's minimum and its maximum, so half as many
permutations are evaluated as values are needed. Values are joined into bands of four; documents
that share a band are candidates, and links are confirmed on the full sets. A pair at similarity
0.75 shares none of the bands with a probability of about 1 in 10,000, and less if it is more
alike.

Documents with equal sets are one node from the start. Within a band every node is compared with
one of them only. Where a band's nodes are still in several components after that, nodes of
different components are compared as well: the band is dealt into blocks, every two blocks meet in
one place, and counts of shared shingles come from an index of each such place. So groups of copies
cost about as many comparisons as they have members, pairs are never listed, and no link between
candidates is lost.

Defined results: texts without words have empty sets, which are linked with nothing; a text of
one to four words is one shingle; repeated rows are linked; rows with a null id take part, but
only other ids name a component; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlens.llm.components import connected_components
from towerlens.llm.tables import read_corpus, stored
from towerlens.llm.text_hashes import mixed, shingle_sets, slices

PERMUTATIONS, BAND_VALUES = 48, 4
LEAST_PERCENT = 75
# Nodes of a band that form a block, and rows that are compared in one call.
BLOCK_NODES, CALL_ROWS = 800, 2_000


def _multipliers() -> np.ndarray:
    """One odd multiplier for each permutation of the 64-bit values."""
    return mixed(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """A row of band keys for each set; no set may be empty."""
    values, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    signature = np.empty((len(sets), 2 * PERMUTATIONS), np.uint64)
    for i, multiplier in enumerate(_multipliers()):
        permuted = values * multiplier
        signature[:, i] = np.minimum.reduceat(permuted, starts)
        signature[:, PERMUTATIONS + i] = np.maximum.reduceat(permuted, starts)
    bands = signature.reshape(len(sets), -1, BAND_VALUES)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for i in range(BAND_VALUES):
        keys = mixed(keys ^ bands[:, :, i])
    return keys


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch["text"].tolist()
        for start, end in slices(texts):
            sets = shingle_sets(texts[start:end])
            full = [i for i, s in enumerate(sets) if len(s)]
            nodes, bands = [None] * len(sets), [None] * len(sets)
            if full:
                for i, keys in zip(full, band_keys([sets[i] for i in full]).astype(np.int64), strict=True):
                    nodes[i], bands[i] = int(mixed(sets[i]).sum().astype(np.int64)), keys
            part = batch.iloc[start:end][["row_key", "id"]].assign(n_shingles=[len(s) for s in sets])
            part["node"], part["bands"] = pd.array(nodes, "Int64"), pd.Series(bands, part.index, dtype=object)
            yield part


def _full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch["text"].tolist()
        for start, end in slices(texts):
            yield pd.DataFrame({"node": batch["node"].iloc[start:end].to_numpy(), "shingles": [s.astype(np.int64) for s in shingle_sets(texts[start:end])]})


def _sets_of(nodes: DataFrame, keyed: DataFrame, places: DataFrame) -> DataFrame:
    """The full sets (node, shingles) of ``nodes``, each from one of its documents."""
    rows = places.join(nodes, "node").select("row_key", "node")
    sets = keyed.join(rows, "row_key").dropDuplicates(["row_key"]).select("node", "text")
    return stored(sets.mapInPandas(_full_sets, "node bigint, shingles array<bigint>"), "shingle-sets")


def _confirmed(pairs: DataFrame, keyed: DataFrame, places: DataFrame) -> DataFrame:
    """Those of the node pairs (a, b) whose full sets are alike enough."""
    sets = _sets_of(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct(), keyed, places)
    first, second = (sets.select(F.col("node").alias(name), F.col("shingles").alias(f"shingles_{name}")) for name in "ab")
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    both = F.size("shingles_a") + F.size("shingles_b") - shared
    return stored(pairs.join(second, "b").join(first, "a").where(100 * shared >= LEAST_PERCENT * both).select("a", "b").distinct(), "near-links")


def _linked_across(places: pd.DataFrame) -> pd.DataFrame:
    """Links between nodes of different components that share a place."""
    found = []
    for _, nodes in places.groupby("place", sort=False):
        sets, component, node = nodes["shingles"].tolist(), nodes["component"].to_numpy(), nodes["node"].to_numpy()
        sizes = np.array([len(s) for s in sets])
        codes = pd.factorize(np.concatenate(sets))[0]
        holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(codes, kind="stable")]
        ends = np.cumsum(np.bincount(codes))
        starts, first = ends - np.bincount(codes), np.cumsum(sizes) - sizes
        for i in range(len(sets) - 1):
            own = codes[first[i] : first[i] + sizes[i]]
            shared = np.bincount(np.concatenate([holders[a:b] for a, b in zip(starts[own], ends[own], strict=True)]), minlength=len(sets))
            alike = (100 * shared >= LEAST_PERCENT * (sizes + sizes[i] - shared)) & (component != component[i])
            found += [(node[i], node[j]) for j in np.flatnonzero(alike[i + 1 :]) + i + 1]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _links_across(split: DataFrame, keyed: DataFrame, places: DataFrame) -> DataFrame:
    """Links between components within bands; ``split`` has band, nodes (in the band), node and
    component."""
    blocks = F.ceil(F.col("nodes") / BLOCK_NODES)
    own = F.pmod(F.xxhash64("node"), blocks)
    # A node meets every block once, its own included; the lesser block comes first.
    meeting = split.select("band", "node", "component", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("other"))
    place = F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other"))
    meeting = stored(meeting.select("node", "component", place.alias("place")), "meeting-nodes")
    sets = _sets_of(meeting.select("node").distinct(), keyed, places)
    calls = meeting.count() // CALL_ROWS + 1
    dealt = meeting.join(sets, "node").withColumn("call", F.pmod("place", F.lit(calls)))
    return stored(dealt.groupBy("call").applyInPandas(lambda rows: _linked_across(rows), "a bigint, b bigint").distinct(), "near-links")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_shingles, component_id (the least id among the documents that
    links lead to), row_key (of its id and text) and kept_key, that of the group's first."""
    keyed = docs.select(F.xxhash64(id_col, text_col).alias("row_key"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    described = stored(keyed.mapInPandas(_describe, "row_key bigint, id bigint, n_shingles bigint, node bigint, bands array<bigint>"), "signatures")
    places = described.where("node is not null").groupBy("node").agg(F.min("row_key").alias("row_key"), F.first("bands").alias("bands"))
    banded = places.select("node", F.explode("bands").alias("band"))
    # Each band has a first node of its own, so members of a large group meet many others.
    first = F.min_by("node", F.xxhash64("band", "node")).alias("first")
    shared = banded.groupBy("band").agg(first, F.count(F.lit(1)).alias("nodes")).where("nodes > 1")
    # Stored before the join, so that Spark can split the rows of a band that very many share.
    members = stored(banded.join(stored(shared, "shared-bands"), "band"), "band-members")

    pairs = stored(members.where("node != first").select(F.least("first", "node").alias("a"), F.greatest("first", "node").alias("b")).distinct(), "near-pairs")
    links = _confirmed(pairs, keyed, places)
    found = connected_components(links)
    split = members.where("nodes > 2").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    several = split.groupBy("band").agg(F.min("component").alias("_c1"), F.max("component").alias("_c2")).where("_c1 != _c2").select("band")
    split = stored(split.join(several, "band").select("band", "nodes", "node", "component"), "split-bands")
    if not split.isEmpty():
        found = connected_components(links.union(_links_across(split, keyed, places)))

    grouped = described.drop("bands").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = (
        grouped.where("component is not null")
        .groupBy("component")
        .agg(F.min("id").alias("component_id"), F.min_by("row_key", F.struct(F.col("id").isNull(), "id", "row_key")).alias("_kept"))
    )
    return grouped.join(least, "component", "left").select(
        "id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"), "row_key", F.coalesce("_kept", "row_key").alias("kept_key")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document (of the least doc_id) left of each group, and one of rows that
    agree in id and text."""
    kept = near_duplicate_groups(docs).where("row_key = kept_key").select("row_key").distinct()
    whole = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    return whole.join(kept, "row_key").dropDuplicates(["row_key"]).select("doc.*")


def duplicates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of each document of the corpus, and whether it is kept."""
    groups = near_duplicate_groups(read_corpus(spark, tables_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
