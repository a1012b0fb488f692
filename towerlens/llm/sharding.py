"""Dealing a corpus into shards of equal bytes, words and rows.

Documents with equal texts form a group. Groups are gathered into cells, and the cells are
placed by vector bin packing: largest first, each into the shard where the dot product of its
(bytes, words, rows) with the shard's residual capacity is highest. The number of cells is
fixed by the number of shards, not by the corpus, so placing them is quick at any size while
the sums behind them are ordinary aggregates.

A group that is large against a shard has cells of its own. They are placed together, as one,
unless the group holds more than a shard's equal part of the bytes, words or rows (such as a
third of all rows): only then are they dealt out. So equal texts share a shard whenever one can
hold them, at any size of the corpus. Cells of ordinary groups hold texts of like length, which
gives the packing many shapes to even out the three sums with.

Defined results: null text has no bytes or words, and equals the empty text; rows that agree
in id and text stay in one cell; an empty table gives an empty result; other columns of the
input are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from towerlens.llm.mixing import WORD
from towerlens.llm.tables import read_corpus, stored

# Bytes that a row takes in a shard beside its text.
ROW_BYTES = 16
# Ordinary cells for each shard and length class, and the number of length classes.
CELLS_PER_SHARD, LENGTH_CLASSES = 16, 12
# A group over this part of a shard, in any measure, has cells of its own; cells are at most
# this part of a shard where equal rows don't prevent it, so numbering their rows stays even.
LARGE_PART = 1 / 32
MEASURES = ("size", "words", "rows")


def place_cells(cells: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each cell (a row of measures): largest cell first, each to where the dot
    product with the residual capacity is highest."""
    share = cells / np.maximum(cells.sum(0), 1) * shards
    residual = np.ones((shards, cells.shape[1]))
    placed = np.zeros(len(cells), np.int64)
    for i in np.argsort(-share.max(1), kind="stable"):
        placed[i] = np.argmax(residual @ share[i])
        residual[placed[i]] -= share[i]
    return placed


def place_groups(cells: np.ndarray, groups: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each cell; cells of one group (-1: none) share it if a shard can hold them."""
    _, group = np.unique(groups, return_inverse=True)
    sums = np.zeros((len(cells), cells.shape[1]))
    np.add.at(sums, group, cells)
    fits = (sums * shards <= cells.sum(0)).all(1)[group] & (groups >= 0)
    _, unit = np.unique(np.where(fits, group, len(cells) + np.arange(len(cells))), return_inverse=True)
    units = np.zeros((unit.max(initial=-1) + 1, cells.shape[1]))
    np.add.at(units, unit, cells)
    return place_cells(units, shards)[unit]


def shard_documents(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, size, text_crc32, shard and slot (its place in the shard)."""
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = stored(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"),
            F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
        ),
        "shard-sizes",
    )
    sums = [F.sum("size").alias("size"), F.sum("words").alias("words"), F.count(F.lit(1)).alias("rows")]
    totals = sized.agg(*sums).first()
    part = [max(totals[m] or 0, 1) / shards * LARGE_PART for m in MEASURES]
    # At most shards / LARGE_PART groups can be large in each measure: a bounded list.
    large = stored(
        sized.groupBy("text_hash")
        .agg(*sums)
        .select("text_hash", F.ceil(F.greatest(*[F.col(m) / p for m, p in zip(MEASURES, part, strict=True)])).alias("pieces"))
        .where("pieces > 1"),
        "shard-large-groups",
    )
    length_class = F.least(F.floor(F.log2(F.col("size"))), F.lit(LENGTH_CLASSES + 5))
    ordinary = F.struct(F.lit(None).cast("bigint").alias("group"), (length_class * 65536 + F.pmod("text_hash", F.lit(shards * CELLS_PER_SHARD))).cast("bigint").alias("piece"))
    own = F.struct(F.col("text_hash").alias("group"), F.pmod(F.xxhash64("id"), F.col("pieces")).alias("piece"))
    celled = sized.join(F.broadcast(large), "text_hash", "left").withColumn("cell", F.when(F.col("pieces").isNull(), ordinary).otherwise(own)).drop("pieces")
    # One row per cell, of which there is a fixed number for each shard.
    cells = celled.groupBy("cell").agg(*sums).orderBy("cell").toPandas()
    groups = pd.factorize(pd.Series([c["group"] for c in cells["cell"]], dtype="Int64"))[0]
    cells["shard"] = place_groups(cells[list(MEASURES)].to_numpy(float).reshape(-1, len(MEASURES)), groups, shards)
    cells["first_slot"] = cells.groupby("shard")["rows"].cumsum() - cells["rows"]
    rows = [(c["group"], int(c["piece"]), int(s), int(f)) for c, s, f in zip(cells["cell"], cells["shard"], cells["first_slot"], strict=True)]
    places = spark.createDataFrame(rows, "`group` bigint, piece bigint, shard int, first_slot bigint").select(F.struct("group", "piece").alias("cell"), "shard", "first_slot")
    in_cell = Window.partitionBy("cell").orderBy("text_hash", "id")
    numbered = celled.withColumn("_n", F.row_number().over(in_cell) - 1)
    return numbered.join(F.broadcast(places), numbered["cell"].eqNullSafe(places["cell"])).select(
        "id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("_n")).alias("slot")
    )


def sharding_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document of the corpus goes when it is dealt into 40 shards of equal size."""
    placed = shard_documents(read_corpus(spark, tables_dir, "documents"))
    return placed.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
