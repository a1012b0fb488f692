"""Mixing the sources of a corpus to target weights.

Each source gets a budget of words. Budgets below a source's size are met by keeping the
documents whose hash lies under a threshold; budgets above it take every document once or
more and the rest by threshold. Thresholds come from histograms: the words of each source are
summed by hash bucket, the bucket in which the running sum crosses the budget is the
boundary, and only that bucket is divided again. No document is sorted, and a smaller budget
always keeps a subset of what a larger one keeps.

Everything is DataFrame operations. A histogram has at most ``sources x 4096`` rows, so a
source that holds most of the corpus is summed on the map side like any other.

Defined results: null text has no words; a null source is a source of its own, last in order;
rows that agree in id and text are kept or dropped together; an empty table gives an empty
result; a source without words has target 0 and its documents are taken once (0 words).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from towerlens.llm.tables import read_corpus, stored

# A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
# The hash has 48 bits, resolved 12 at a time.
HASH_BITS, STEP_BITS = 48, 12


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (3.0, 1.0, 2.0), budget_share: float = 1.5, most_repeats: float = 2.0
) -> DataFrame:
    """Target words of each source, from one row per source (source, source_size).

    Sources in order of their names (null last) get the weights in turn and share
    ``budget_share`` of all words; no target exceeds ``most_repeats`` times its source, and
    what that leaves over is shared again by weight. The final level ``target / weight`` of
    the sources below their limit is found in one pass over the sources, ordered by the level
    at which each reaches its limit.
    """
    by_name, by_limit = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("_limit_level", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    limited = sizes.select("source", "source_size", weight.alias("_weight"), (F.col("source_size") * float(most_repeats)).alias("_limit")).withColumn(
        "_limit_level", F.col("_limit") / F.col("_weight")
    )
    left_over = F.sum("source_size").over(everything) * float(budget_share) - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0))
    weight_left = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(earlier), F.lit(0.0))
    return limited.withColumn("_level", left_over / weight_left).select(
        "source",
        "source_size",
        F.least(F.col("_limit"), F.col("_weight") * F.max("_level").over(everything)).alias("target"),
    )


def _thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole copies of every document, and the hash below which one more is taken."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(1))
    state = stored(
        targets.withColumn("whole", whole).select(
            "source", "source_size", "target", "whole", (F.col("target") - F.col("whole") * F.col("source_size")).alias("wanted"), F.lit(0).cast("bigint").alias("prefix")
        ),
        "mix-targets",
    )
    for shift in range(HASH_BITS - STEP_BITS, -1, -STEP_BITS):
        last = shift == 0
        boundary = state.select(F.col("source").alias("_s"), F.col("prefix").alias("_p"))
        inside = sized.join(boundary, F.col("source").eqNullSafe(F.col("_s")) & (F.shiftright("hash", shift + STEP_BITS) == F.col("_p")))
        histogram = inside.groupBy("source", F.shiftright("hash", shift).alias("bucket")).agg(F.sum("size").alias("words"))
        upto = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        summed = histogram.withColumn("below", F.coalesce(F.sum("words").over(upto), F.lit(0))).select(F.col("source").alias("_s"), "bucket", "words", "below")
        crossing = F.max(F.when(F.col("below") <= F.col("wanted"), F.struct("bucket", "below", "words")))
        found = (
            state.join(summed, F.col("source").eqNullSafe(F.col("_s")), "left")
            .groupBy("source", "source_size", "target", "whole", "wanted", "prefix")
            .agg(crossing.alias("at"))
        )
        left = F.col("wanted") - F.coalesce(F.col("at.below"), F.lit(0))
        prefix = F.coalesce(F.col("at.bucket"), F.col("prefix") * (1 << STEP_BITS))
        if last:  # what is left is one document, taken if that brings the sum nearer to its target
            prefix = prefix + F.when(left * 2 > F.coalesce(F.col("at.words"), F.lit(0)), F.lit(1)).otherwise(F.lit(0))
        state = stored(found.select("source", "source_size", "target", "whole", left.alias("wanted"), prefix.cast("bigint").alias("prefix")), "mix-thresholds")
    return state


def _measured(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """Each row as one struct, with its source, size in words and 48-bit hash."""
    return docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        F.shiftrightunsigned(F.xxhash64(id_col, text_col), 64 - HASH_BITS).alias("hash"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3.0, 1.0, 2.0),
    budget_share: float = 1.5,
    most_repeats: float = 2.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per document: ``doc`` (its columns as a struct), ``size``, ``source_size``,
    ``target`` and ``copies``, how often the mix takes the document (0 for left out)."""
    sized = stored(_measured(docs, id_col, text_col, source_col).select("source", "size", "hash"), "mix-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    thresholds = _thresholds(sized, source_targets(sizes, weights, budget_share, most_repeats))
    chosen = thresholds.select(F.col("source").alias("_s"), "source_size", "target", "whole", "prefix")
    # The limit matters to documents without words, which add nothing to any sum.
    copies = F.col("whole") + (F.col("hash") < F.col("prefix")).cast("bigint")
    return (
        _measured(docs, id_col, text_col, source_col)
        .join(chosen, F.col("source").eqNullSafe(F.col("_s")), "left")
        .select("doc", "size", "source_size", "target", F.least(copies, F.ceil(F.lit(most_repeats))).alias("copies"))
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself: every document as often as the mix takes it."""
    mixed = mix_sources(docs, **options)
    return mixed.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies")))).select("doc.*")


def mixing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from each document of the corpus."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
