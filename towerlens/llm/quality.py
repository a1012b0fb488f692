"""Keeping documents of good quality: fixed rules first, then boosted trees.

Each text is described by a few statistics (word lengths, symbols, capitals, repeated lines
and repeated runs of words). Documents that break a fixed rule go; the others are judged by
gradient-boosted trees fitted to labelled documents. Trees are fitted in numpy on a bounded
sample and flattened into node arrays, so a batch of documents walks all trees together.
Features on which more can only be worse (symbols, repetition) have monotonic constraints.

Defined results: null text has no words; documents with fewer than ``MIN_WORDS`` words fail;
without labels of both kinds only the fixed rules decide; repeated rows are judged alike;
other columns pass through unless they have an output column's name.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from towerlens.llm.tables import read_corpus

MIN_WORDS, MOST_REPEATED_PERCENT, WINDOW = 10, 20, 5
SYMBOLS = re.compile(rb"[#*$%&|<>]")
CAPITALS, DIGITS, SMALL = (bytes(range(a, b)) for a, b in ((65, 91), (48, 58), (97, 123)))

# Labelled documents used at most to fit the trees, and the share of trees' trust (probability
# of good quality) under which a document goes. It is low, as a good document lost costs more
# than a poor one kept.
TRAINING_ROWS, LEAST_QUALITY = 20_000, 0.2

# Statistics and the direction in which quality may change as each grows (0: either).
FEATURES = {
    "log_words": 0,
    "mean_word_chars": 0,
    "symbols_per_word": -1,
    "capital_share": -1,
    "digit_share": 0,
    "mark_share": -1,
    "repeated_lines": -1,
    "repeated_words": -1,
    "distinct_words": 0,
    "words_per_line": 0,
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
STATISTICS = StructType([*(StructField(c, LongType()) for c in COUNTS), StructField("features", ArrayType(DoubleType()))])


def repeated_window_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in runs of ``window`` words found twice or more in the text."""
    if len(words) <= window:
        return 0
    runs = list(zip(*[words[i:] for i in range(window)], strict=False))
    counts = Counter(runs)
    if len(counts) == len(runs):
        return 0
    covered = end = 0
    for at, run in enumerate(runs):
        if counts[run] > 1:
            covered += at + window - max(at, end)
            end = at + window
    return covered


def describe(text: str | None) -> tuple:
    """The counts and features of one text. Words are separated by ASCII white space."""
    data = (text or "").encode()
    words = data.split()
    n, joined = len(words), b"".join(words)
    chars = len(joined.decode())
    symbols = len(SYMBOLS.findall(data))
    lines = [line for line in data.split(b"\n") if line.strip()]
    dup_lines = len(lines) - len(set(lines))
    repeated = repeated_window_words(words)
    size, some = max(len(joined), 1), max(n, 1)
    capitals, digits, small = (size - len(joined.translate(None, kind)) if joined else 0 for kind in (CAPITALS, DIGITS, SMALL))
    beyond_ascii = len(joined) - len(joined.decode().encode("ascii", "ignore"))
    marks = len(joined) - capitals - digits - small - beyond_ascii
    features = [
        float(np.log1p(n)),
        chars / some,
        symbols / some,
        capitals / size,
        digits / size,
        marks / size,
        dup_lines / max(len(lines), 1),
        repeated / some,
        len(set(words)) / some,
        n / max(len(lines), 1),
    ]
    return n, chars, symbols, dup_lines, repeated, features


@pandas_udf(STATISTICS)
def text_statistics(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([describe(text) for text in texts], columns=[*COUNTS, "features"])


@dataclass
class Trees:
    """Boosted trees as node arrays: node ``i`` sends a row to ``left[i]`` if its feature is at
    most ``threshold[i]``, else to the node after that; leaves point to themselves."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int
    base: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        at = np.broadcast_to(self.roots, (len(rows), len(self.roots))).copy()
        for _ in range(self.depth):
            beyond = np.take_along_axis(rows, self.feature[at], 1) > self.threshold[at]
            at = self.left[at] + (beyond & (self.left[at] != at))
        return 1 / (1 + np.exp(-self.base - self.value[at].sum(1)))


def fit_trees(rows: np.ndarray, good: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64, ridge: float = 1.0) -> Trees:
    """Fit to labels 0 and 1 by logistic loss, with splits between quantiles of each feature.

    A constraint rejects splits whose sides would go the wrong way, and bounds the values below
    each side by the middle between them, so the whole tree is monotonic.
    """
    directions = np.array(list(FEATURES.values()))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T, strict=True)], 1)
    base = float(np.log(good.mean() / (1 - good.mean())))
    score = np.full(len(rows), base)
    roots, feature, threshold, left, value = [], [], [], [], []

    def add_node(v: float) -> int:
        feature.append(0), threshold.append(np.inf), left.append(len(left)), value.append(v)
        return len(left) - 1

    def grow(node: int, inside: np.ndarray, grad: np.ndarray, hess: np.ndarray, low: float, high: float, level: int) -> None:
        best = (1e-6, None)
        total_g, total_h = grad[inside].sum(), hess[inside].sum()
        for f, direction in enumerate(directions if level else ()):
            size = len(edges[f]) + 1
            g = np.bincount(binned[inside, f], grad[inside], size).cumsum()[:-1]
            h = np.bincount(binned[inside, f], hess[inside], size).cumsum()[:-1]
            a, b = np.clip(g / (h + ridge), low, high), np.clip((total_g - g) / (total_h - h + ridge), low, high)
            gain = g**2 / (h + ridge) + (total_g - g) ** 2 / (total_h - h + ridge) - total_g**2 / (total_h + ridge)
            gain = np.where((h > 1) & (total_h - h > 1) & (direction * (b - a) >= 0), gain, 0)
            if len(gain) and gain.max() > best[0]:
                k = int(gain.argmax())
                best = (gain[k], (f, k, a[k], b[k], direction))
        if best[1] is None:
            score[inside] += value[node]
            return
        f, k, a, b, direction = best[1]
        middle = (a + b) / 2
        first, second = add_node(rate * a), add_node(rate * b)
        feature[node], threshold[node], left[node], value[node] = f, edges[f][k], first, 0.0
        under = binned[inside, f] <= k
        bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}[int(direction)]
        grow(first, inside[under], grad, hess, *bounds[0], level - 1)
        grow(second, inside[~under], grad, hess, *bounds[1], level - 1)

    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        roots.append(add_node(0.0))
        grow(roots[-1], np.arange(len(rows)), good - p, p * (1 - p), -np.inf, np.inf, depth)
    return Trees(*map(np.array, (roots, feature, threshold, left, value)), depth, base)


def fit_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Trees | None:
    """Trees for the quality labels (doc_id, quality) of ``docs``; None without both kinds."""
    sample = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(training_rows)
    described = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(text_statistics("text").features.alias("features"), "quality")
    found = described.toPandas()
    if found["quality"].nunique() < 2:
        return None
    order = np.lexsort([found["quality"], *np.stack(found["features"]).T])
    return fit_trees(np.stack(found["features"])[order], found["quality"].to_numpy(float)[order])


def judge_quality(docs: DataFrame, trees: Trees | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``quality``: a struct of the counts, ``base_failed``, ``probability`` (of
    good quality; null without trees) and ``kept``."""

    # One function describes texts and judges them, so that a task needs one Python worker.
    @pandas_udf(StructType([*STATISTICS.fields[:-1], StructField("probability", DoubleType())]))
    def judged(texts: pd.Series) -> pd.DataFrame:
        described = pd.DataFrame([describe(text) for text in texts], columns=[*COUNTS, "features"])
        features = described.pop("features")
        described["probability"] = trees.probability(np.stack(features)) if trees is not None and len(features) else None
        return described

    words, repeated, trust = (F.col("quality")[c] for c in ("n_words", "n_repeat_words", "probability"))
    failed = (words < MIN_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * words)
    kept = ~failed & F.coalesce(trust >= LEAST_QUALITY, F.lit(True))
    counts = [F.col("quality")[c].alias(c) for c in COUNTS]
    return docs.withColumn("quality", judged(text_col)).withColumn(
        "quality", F.struct(*counts, failed.alias("base_failed"), trust.alias("probability"), kept.alias("kept"))
    )


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents of ``docs`` that are kept, with their columns."""
    whole = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    return judge_quality(whole, fit_quality(docs, labels)).where("quality.kept").select("doc.*")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statistics of each document and whether it is kept."""
    docs, labels = read_corpus(spark, tables_dir, "documents").select("doc_id", "text"), read_corpus(spark, tables_dir, "labels")
    judged = judge_quality(docs, fit_quality(docs, labels))
    return judged.select("doc_id", *[f"quality.{c}" for c in COUNTS], "quality.base_failed", "quality.kept", "quality.probability")
