"""Finding and collapsing passages that repeat the same words over and over.

A *run* is a stretch of consecutive words in which words a *period* apart are identical, at least
``LEAST_TURNS`` periods and ``LEAST_WORDS`` words long, that no neighbouring word extends. Its period
is the smallest it has.

Periods are sought octave by octave. For periods from S to 2 S a document is laid out in overlapping
tiles, one for each multiple of S, its *boundary*. Every run of such a period holds a boundary from
which S words equal the S words one period further on, so tiles in which no such words follow can hold
no run and are left out. The other tiles are dealt out by themselves, so a very long document is solved
in many tasks. In each tile two Z-functions, of the words after the boundary and of the words before it
read backwards, tell for every period how far it holds to both sides. A tile sees a fragment of a longer
run; fragments of one document and period overlap by a period at least and are stitched together.

Defined results: null text has no words; repeated rows give equal results; words are separated by ASCII
white space and compared exactly; other columns pass through. Texts are never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from towerlens.llm.text_hashes import BASE, BYTE_VALUES, INVERSE, powers, slices, word_hashes

LEAST_WORDS, LEAST_TURNS = 24, 3
# Words from one boundary to the next in the first octave, which holds all shorter periods too. Runs
# of periods below it are long enough to hold a boundary as described above.
FIRST_STEP = 8
# Words of tiles sent on at once, divided by 5.
SENT_WORDS = 1 << 18

TILE = "row_key bigint, step bigint, boundary bigint, before int, words array<int>"
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def boundaries(sums: np.ndarray, bounds: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Of the texts whose words lie between ``bounds`` (``sums``: running sums of their hashes): the
    boundaries (text, word number) from which ``step`` words occur again one period of the octave
    further on."""
    sizes = np.diff(bounds)
    long_enough = np.flatnonzero(sizes >= LEAST_TURNS * step)
    if not len(long_enough):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    # Each place in those texts from which ``step`` words follow.
    places = sizes[long_enough] - step + 1
    text = np.repeat(long_enough, places)
    at = np.arange(len(text)) - np.repeat(np.cumsum(places) - places, places)
    start = bounds[text] + at
    following = (sums[start + step] - sums[start]) * powers(INVERSE, len(sums))[start]
    index, nearest = np.arange(len(at)), at % step
    found_text, found_at = [], []
    # Back to the boundary before the last; in the first octave also to the last.
    for back in (nearest + step, nearest) if step == FIRST_STEP else (nearest + step,):
        same = np.flatnonzero((at >= back) & (back > 0) & (following == following[index - np.minimum(back, at)]))
        found_text.append(text[same])
        found_at.append(at[same] - back[same])
    found = np.unique(np.stack([np.concatenate(found_text), np.concatenate(found_at)]), axis=1)
    return found[0], found[1]


def _tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        keys, texts = batch["row_key"].to_numpy(), batch["text"].tolist()
        for begin, end in slices(texts):
            hashes, bounds = word_hashes(texts[begin:end], BYTE_VALUES)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(BASE, len(hashes)))])
            codes, step, longest = None, FIRST_STEP, np.diff(bounds).max()
            while LEAST_TURNS * step <= longest:
                text, at = boundaries(sums, bounds, step)
                if len(text) and codes is None:
                    codes = np.unique(hashes, return_inverse=True)[1].astype(np.int32)
                together = max(1, SENT_WORDS // step)
                for some in range(0, len(text), together):
                    owner, boundary = text[some : some + together], at[some : some + together]
                    first = np.maximum(boundary - step, 0)
                    last = np.minimum(boundary + 4 * step, bounds[owner + 1] - bounds[owner])
                    words = [codes[bounds[t] + a : bounds[t] + b] for t, a, b in zip(owner, first, last, strict=True)]
                    yield pd.DataFrame({"row_key": keys[begin:end][owner], "step": step, "boundary": boundary, "before": boundary - first, "words": words})
                step *= 2


def z_function(words: list[int]) -> list[int]:
    """For each place how many words from there equal those at the start."""
    n = len(words)
    found, left, right = [0] * n, 0, 0
    for i in range(1, n):
        k = min(right - i, found[i - left]) if i < right else 0
        while i + k < n and words[k] == words[i + k]:
            k += 1
        if i + k > right:
            left, right = i, i + k
        found[i] = k
    return found


@lru_cache(1 << 16)
def largest_divisors(n: int) -> tuple[int, ...]:
    """n divided by each of its prime factors."""
    found, rest, factor = [], n, 2
    while factor * factor <= rest:
        if rest % factor == 0:
            found.append(n // factor)
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return (*found, n // rest) if rest > 1 else tuple(found)


def tile_fragments(words: list[int], before: int, step: int) -> Iterator[tuple[int, int, int]]:
    """(period, words before the boundary, words after it) of each run of the octave in a tile.

    Periods that are multiples of a shorter one are left to that one's octave.
    """
    after = z_function(words[before:])
    periods = [q for q in range(1 if step == FIRST_STEP else step, min(2 * step, len(after))) if after[q] >= step]
    periods = [q for q in periods if not any(after[p] >= q - p for p in largest_divisors(q))]
    if periods:
        # A mark that equals no word stands between the words before the boundary and the whole.
        seen = words[: before + 2 * step]
        back = z_function([*reversed(words[:before]), -1, *reversed(seen)])
        for q in periods:
            yield q, back[len(seen) + 1 - q], q + after[q]


def _fragments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for key, step, boundary, before, words in batch.itertuples(index=False):
            rows += [(key, q, boundary - left, boundary + right) for q, left, right in tile_fragments(words.tolist(), before, step)]
        yield pd.DataFrame(rows, columns=["row_key", "period", "start", "end"], dtype="int64")


def find_runs(keyed: DataFrame) -> DataFrame:
    """(row_key, runs): the runs of each text (row_key, text) that has any, by start and period."""
    dealt = keyed.mapInPandas(_tiles, TILE).repartition("row_key", "step", "boundary")
    fragments = dealt.mapInPandas(_fragments, "row_key bigint, period bigint, start bigint, end bigint")
    in_order = Window.partitionBy("row_key", "period").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") + F.col("period") > reached, F.lit(True))
    stitched = (
        fragments.withColumn("begins", begins.cast("int"))
        .withColumn("run", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("row_key", "period", "run")
        .agg(F.min("start").alias("start"), (F.max("end") - F.min("start")).alias("length"))
        .where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_TURNS * F.col("period")))
    )
    return stitched.groupBy("row_key").agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))


@pandas_udf(StringType())
def _collapsed(texts: pd.Series, runs: pd.Series) -> pd.Series:
    collapsed = []
    for text, found in zip(texts, runs, strict=True):
        words = (text or "").encode().split()
        if found is not None and len(found):
            change = np.zeros(len(words) + 1, np.int64)
            for run in found:
                change[run["start"] + run["period"]] += 1
                change[run["start"] + run["length"]] -= 1
            words = [word for word, inside in zip(words, np.cumsum(change).tolist(), strict=False) if not inside]
        collapsed.append(b" ".join(words).decode())
    return pd.Series(collapsed, dtype=object)


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc`` (its columns as a struct), ``runs`` (by start, then period;
    empty without any) and ``collapsed``, its words without those that a run repeats, joined by
    single spaces."""
    key = F.xxhash64(id_col, text_col).alias("row_key")
    runs = find_runs(docs.select(key, F.col(text_col).alias("text")))
    whole = docs.select(key, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    found = whole.join(runs, "row_key", "left")
    return found.select("doc", F.coalesce("runs", F.array().cast(RUNS)).alias("runs"), _collapsed(f"doc.`{text_col}`", "runs").alias("collapsed"))


def without_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with each run in their texts reduced to its first period; texts without runs stay
    as they are."""
    text = F.when(F.size("runs") > 0, F.col("collapsed")).otherwise(F.col("doc.text"))
    return collapse_runs(docs).select(*[text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def most_repeated(runs: Column) -> Column:
    """The run with the most turns, the first of several; null without runs."""
    more = lambda best, run: run["length"] * best["period"] > best["length"] * run["period"]
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(more(best, run), run).otherwise(best))


def run_digests(docs: DataFrame) -> DataFrame:
    """For each document the number of its runs, the one with the most turns, and digests of all
    runs and of the collapsed text."""
    found = collapse_runs(docs.select("doc_id", "text")).withColumn("most", most_repeated(F.col("runs")))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.select(
        "doc.doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
