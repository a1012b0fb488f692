"""Scoring texts with a byte-level language model by context-tree weighting.

The next byte is predicted bit by bit. For each context (the last 0 to 4 bytes) and the bits of
the byte so far, a Krichevsky-Trofimov estimate gives the next bit; estimates of all depths are
mixed with the weights that context-tree weighting gives them after the learned texts. The sum
over a text is its log10 probability, and so its code length.

Documents are dealt into chunks of some megabytes. A chunk reports the distinct words and
five-byte strings it holds, with their counts in the documents to learn from; these meet in joins
by word and string, and each chunk gets back what it asked for. So neither the vocabulary nor the
model is ever held in one place, and both grow with the corpus. Only the top of the tree, 255
nodes, is known to all.

A word model with add-one smoothing is scored beside it, for comparison.

Defined results: A-Z count as a-z; null text is empty; each text ends with an end mark, which both
models predict; without any text to learn from every bit has probability 1/2; repeated rows are
scored alike; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlens.llm.tables import read_corpus, stored
from towerlens.llm.text_hashes import slices, word_hashes

CONTEXT_BYTES = 4
CHUNK_BYTES = 12 << 20
WORD, STRING, TOP = 0, 1, 2
# Stands for the end of a text among the hashes of words.
END_OF_TEXT = np.uint64(0x9D5C1F2A7B3E4D61)
LOG_HALF = float(np.log(0.5))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """log of the gamma function for x > 0: Stirling's series at x + 8, then back by recurrence."""
    below = np.ones_like(x)
    for i in range(8):
        below = below * (x + i)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - np.log(below)


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """log probability that a Krichevsky-Trofimov estimator gives to so many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - np.log(np.pi) - log_gamma(zeros + ones + 1.0)


def byte_strings(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts with the CONTEXT_BYTES before it, as one number, and the first of
    each text. Texts begin after zero bytes and end with one."""
    parts = [(text or "").encode().lower() for text in texts]
    data = np.frombuffer(b"".join(bytes(CONTEXT_BYTES) + part + b"\0" for part in parts), np.uint8)
    strings = np.zeros(len(data) - CONTEXT_BYTES, np.uint64)
    for i in range(CONTEXT_BYTES + 1):
        strings = (strings << np.uint64(8)) | data[i : i + len(strings)]
    sizes = np.array([len(part) + 1 for part in parts])
    first = np.cumsum(sizes) - sizes
    return strings[np.arange(sizes.sum()) + np.repeat(CONTEXT_BYTES * np.arange(len(parts)), sizes)], first


def _words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of the texts, an end mark after each text, and the first of each text."""
    hashes, bounds = word_hashes(texts)
    return np.insert(hashes, bounds[1:], END_OF_TEXT), bounds[:-1] + np.arange(len(texts))


def _gathered(chunk: pd.DataFrame) -> pd.DataFrame:
    """Distinct words and strings of a chunk, and how often documents to learn from hold them."""
    texts, learned, parts = chunk["text"].tolist(), chunk["learned"].to_numpy(float), []
    for start, end in slices(texts, 1 << 20):
        for kind, of in ((WORD, _words), (STRING, byte_strings)):
            values, first = of(texts[start:end])
            codes, keys = pd.factorize(values)
            counted = np.bincount(codes, np.repeat(learned[start:end], np.diff(first, append=len(values))), len(keys))
            parts.append(pd.DataFrame({"kind": kind, "key": keys.astype(np.uint64).view(np.int64), "times": counted.astype(np.int64)}))
    found = pd.concat(parts).groupby(["kind", "key"], as_index=False, sort=False)["times"].sum()
    found.insert(0, "chunk", chunk["chunk"].iloc[0])
    return found


def _subtree(strings: pd.DataFrame) -> pd.DataFrame:
    """Bit probabilities of the strings (key, times) that share the byte before last, mixed over
    depths from 1; and for each bit prefix the weighted log probability of this subtree."""
    key, times = strings["key"].to_numpy(), strings["times"].to_numpy(float)
    byte, context = key & 255, key >> 8
    mixed_bits, tops = np.empty((len(key), 8)), []
    for bit in range(8):
        prefix, value = (byte | 256) >> (8 - bit), (byte >> (7 - bit)) & 1
        below, chance, log_weighted = None, None, None
        for depth in range(CONTEXT_BYTES, 0, -1):
            node = ((context & ((1 << 8 * depth) - 1)) << 8) | prefix
            _, sample, at = np.unique(node, return_index=True, return_inverse=True)
            ones, every = np.bincount(at, times * value), np.bincount(at, times)
            estimate = log_estimate(every - ones, ones)
            own = (np.where(value == 1, ones[at], (every - ones)[at]) + 0.5) / (every[at] + 1)
            if below is None:
                log_weighted, chance = estimate, own
            else:
                children = np.bincount(at[below], log_weighted, len(every))
                log_weighted = np.logaddexp(LOG_HALF + estimate, LOG_HALF + children)
                share = np.exp(LOG_HALF + estimate - log_weighted)[at]
                chance = share * own + (1 - share) * chance
            below = sample
        mixed_bits[:, bit] = chance
        tops.append(pd.DataFrame({"kind": TOP, "key": prefix[below], "log_weighted": log_weighted, "bits": None}))
    return pd.concat([pd.DataFrame({"kind": STRING, "key": key, "log_weighted": 0.0, "bits": list(mixed_bits.astype(np.float32))}), *tops])


def _top_of_tree(counts: DataFrame, subtrees: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For each bit prefix the share of the estimate without context, and its chance of a 1."""
    of_bytes = np.zeros(256)
    for byte, times in counts.groupBy(F.col("key").bitwiseAND(255)).agg(F.sum("times")).collect():  # 256 rows at most
        of_bytes[byte] = times
    children = np.zeros(256)
    for prefix, log_weighted in subtrees.where(F.col("kind") == TOP).groupBy("key").agg(F.sum("log_weighted")).collect():  # 255 rows at most
        children[prefix] = log_weighted
    # Counts of prefixes: those of bytes are the leaves of a heap with the root at 1.
    heap = np.concatenate([np.zeros(256), of_bytes])
    for prefix in range(255, 0, -1):
        heap[prefix] = heap[2 * prefix] + heap[2 * prefix + 1]
    ones, every = heap[1::2].copy(), heap[:256]
    ones[0] = 0  # no prefix has number 0
    estimate = log_estimate(every - ones, ones)
    share = np.exp(LOG_HALF + estimate - np.logaddexp(LOG_HALF + estimate, LOG_HALF + children))
    return share, (ones + 0.5) / (every + 1)


def string_scores(counts: DataFrame) -> DataFrame:
    """(key, value): log10 probability of the last byte of each string after its other bytes."""
    by_last = counts.withColumn("last", F.shiftright("key", 8).bitwiseAND(255))
    subtrees = stored(
        by_last.groupBy("last").applyInPandas(lambda strings: _subtree(strings), "kind int, key bigint, log_weighted double, bits array<float>"), "context-trees"
    )
    share, chance_of_one = _top_of_tree(counts, subtrees)

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            key, total = batch["key"].to_numpy(), np.zeros(len(batch))
            bits = np.stack(batch["bits"]).astype(float) if len(batch) else np.empty((0, 8))
            for bit in range(8):
                prefix, value = ((key & 255) | 256) >> (8 - bit), (key >> (7 - bit)) & 1
                own = np.where(value == 1, chance_of_one[prefix], 1 - chance_of_one[prefix])
                total += np.log10(share[prefix] * own + (1 - share[prefix]) * bits[:, bit])
            yield pd.DataFrame({"key": key, "value": total})

    return subtrees.where(F.col("kind") == STRING).select("key", "bits").mapInPandas(finish, "key bigint, value double")


def score_documents(docs: DataFrame) -> DataFrame:
    """Score all of ``docs`` (id, text, learned) by models of those with ``learned`` true: id,
    learned, n_tokens, n_known, train_tokens, base_score and score."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunk = F.pmod(F.xxhash64("id", "text"), F.lit(total // CHUNK_BYTES + 1)).alias("chunk")
    dealt = docs.select(chunk, "id", "text", "learned")
    gathered = stored(dealt.groupBy("chunk").applyInPandas(lambda texts: _gathered(texts), "chunk bigint, kind int, key bigint, times bigint"), "corpus-counts")
    counts = stored(gathered.groupBy("kind", "key").agg(F.sum("times").alias("times")), "corpus-totals")
    words, strings = (counts.where(F.col("kind") == kind).select("key", "times") for kind in (WORD, STRING))
    train_tokens, vocabulary = words.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count_if(F.col("times") > 0)).first()
    known = words.select(F.lit(WORD).alias("kind"), "key", F.col("times").cast("double").alias("value"))
    answers = gathered.select("chunk", "kind", "key").join(known.union(string_scores(strings).select(F.lit(STRING).alias("kind"), "key", "value")), ["kind", "key"])

    def score(chunk: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        texts, rows = chunk["text"].tolist(), []
        tables = []
        for kind in (WORD, STRING):
            of_kind = answers[answers["kind"] == kind]
            keys = of_kind["key"].to_numpy().view(np.uint64)
            order = np.argsort(keys)
            tables.append((keys[order], of_kind["value"].to_numpy()[order]))
        for start, end in slices(texts, 1 << 20):
            found = []
            for (keys, values), of in zip(tables, (_words, byte_strings), strict=True):
                asked, first = of(texts[start:end])
                codes, distinct = pd.factorize(asked)
                found.append((values[np.searchsorted(keys, distinct.astype(np.uint64))][codes], first))
            (times, first_word), (logs, first_byte) = found
            base = np.log10((times + 1) / (train_tokens + vocabulary + 1))
            rows.append(
                pd.DataFrame(
                    {
                        "id": chunk["id"].iloc[start:end].to_numpy(),
                        "learned": chunk["learned"].iloc[start:end].to_numpy(),
                        "n_tokens": np.diff(first_word, append=len(times)),
                        "n_known": np.add.reduceat((times > 0).astype(np.int64), first_word),
                        "train_tokens": train_tokens,
                        "base_score": np.add.reduceat(base, first_word),
                        "score": np.add.reduceat(logs, first_byte),
                    }
                )
            )
        return pd.concat(rows)

    columns = "id bigint, learned boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(score, columns)


def scoring_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document of the corpus by models learned from about six in seven of them;
    the others are held out, by a checksum of their ids."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    docs = read_corpus(spark, tables_dir, "documents").select(F.col("doc_id").alias("id"), "text", (~held_out).alias("learned"))
    scored = score_documents(docs)
    return scored.select(F.col("id").alias("doc_id"), (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
