"""Removing passages that occur more than once in a corpus, to the byte.

A byte goes if a string of ``length`` bytes that covers it also starts anywhere else, in the same
document or another.

Texts are parsed by rolling hashes: every string of ``length`` bytes has one trigger, the place
inside it where the rolling hash is least. Neighbouring strings mostly share their trigger, so a
text falls into parts, each the starts of strings with one trigger. As the trigger depends on the
string alone, equal strings have their triggers at the same place. For each part two hashes are
compared over the whole corpus:

* its core, bytes that all strings of the part (or of any part that could equal one of its
  strings) contain: a core found once means that no string of the part repeats;
* its full text, over all its strings: one found twice means that every string repeats.

Only parts between the two (edges of repeated passages) are divided, first into parts of up to 16
strings and then into single strings, where core and full text are the same. Of equal parts one
stands for all, so thousands of copies cost no more than two. This gives what neighbours in a
suffix array of the corpus would: whether any other suffix shares ``length`` bytes.

Defined results: null text is empty; shorter texts repeat nothing; repeated rows remove each
other's bytes; bytes are removed even inside a character, and ``without_repeats`` drops what is
left of such a character; other columns pass through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from towerlens.llm.tables import discard, read_corpus, stored
from towerlens.llm.text_hashes import INVERSE, powers, running_sums, slices, span_hashes

# Bytes of a repeated string, unless another length is given.
LENGTH = 400
# Bytes of a passage of about 50 words.
PASSAGE_LENGTH = 250
# Bytes that the rolling hash spans.
TRIGGER = 64
# Strings in a part at the second and third level; the first has one part for each trigger.
STEPS = (16, 1)

PART = "row_key bigint, start bigint, n bigint, trigger bigint, core bigint, full bigint"
REMOVED = StructType([StructField("n_removed", LongType()), StructField("n_spans", LongType()), StructField("kept", BinaryType()), StructField("text", StringType())])


def triggers(sums: np.ndarray, length: int) -> np.ndarray:
    """For each string of ``length`` bytes the place of its trigger, the last one if several are
    equal. Least values in a sliding window come from running minima of blocks, from the left
    and from the right."""
    places = len(sums) - TRIGGER
    width = length - TRIGGER + 1
    rolling = (sums[TRIGGER:] - sums[:-TRIGGER]) * powers(INVERSE, places)
    rolling = (rolling ^ (rolling >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    ranked = (rolling & np.uint64(0xFFFFFFFF00000000)) | (np.uint64(0xFFFFFFFF) - np.arange(places, dtype=np.uint64))
    blocks = np.full(-(-places // width) * width, ~np.uint64(0))
    blocks[:places] = ranked
    blocks = blocks.reshape(-1, width)
    from_left = np.minimum.accumulate(blocks, 1).ravel()[width - 1 : places]
    from_right = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()[: places - width + 1]
    return 0xFFFFFFFF - (np.minimum(from_left, from_right) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def bytes_of(text: str | bytes | None) -> bytes:
    return text if isinstance(text, bytes) else (text or "").encode()


def text_parts(text: str | bytes | None, length: int) -> np.ndarray:
    """The first parts of a text: rows of start, n, trigger (from the start), core and full."""
    data = np.frombuffer(bytes_of(text), np.uint8)
    if len(data) < length:
        return np.empty((0, 5), np.int64)
    sums = running_sums(data)
    place = triggers(sums, length)
    starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    n = np.diff(starts, append=len(place))
    place = place[starts]
    core, full = span_hashes(sums, place, place + TRIGGER), span_hashes(sums, starts, starts + n - 1 + length)
    return np.stack([starts, n, place - starts, core.view(np.int64), full.view(np.int64)], 1)


def _first_parts(length: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def first_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, texts = batch["row_key"].to_numpy(), batch["text"].tolist()
            for start, end in slices(texts, 1 << 22):
                parts = [text_parts(text, length) for text in texts[start:end]]
                found = pd.DataFrame(np.concatenate(parts), columns=["start", "n", "trigger", "core", "full"])
                found.insert(0, "row_key", np.repeat(keys[start:end], [len(p) for p in parts]))
                yield found

    return first_parts


def _cut(length: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A function that takes the bytes of the wanted parts from each text."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text, starts, ns, places in batch[["row_key", "text", "starts", "ns", "triggers"]].itertuples(index=False):
                data = bytes_of(text)
                pieces = [data[s : s + n - 1 + length] for s, n in zip(starts.tolist(), ns.tolist(), strict=True)]
                yield pd.DataFrame({"row_key": key, "start": starts, "n": ns, "trigger": places, "data": pieces})

    return cut


def divided(step: int, length: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A function that divides parts into ones of up to ``step`` strings, counted from the
    trigger, so that equal strings fall into the same place of like parts."""

    def divide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin, end in slices(batch["data"].tolist(), 1 << 20):
                part = batch.iloc[begin:end]
                n, data = part["n"].to_numpy(), part["data"].tolist()
                sums = running_sums(np.frombuffer(b"".join(data), np.uint8))
                offset = np.cumsum([0, *map(len, data[:-1])])
                owner = np.repeat(np.arange(len(n)), n)
                at = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
                group = (part["trigger"].to_numpy()[owner] - at) // step
                first = np.flatnonzero(np.concatenate([[True], (group[1:] != group[:-1]) | (owner[1:] != owner[:-1])]))
                count = np.diff(first, append=len(owner))
                owner, at, group = owner[first], at[first], group[first]
                place = part["trigger"].to_numpy()[owner]
                core = offset[owner] + place - group * step
                full = offset[owner] + at
                yield pd.DataFrame(
                    {
                        "row_key": part["row_key"].to_numpy()[owner],
                        "within": part["start"].to_numpy()[owner],
                        "start": part["start"].to_numpy()[owner] + at,
                        "n": count,
                        "trigger": place - at,
                        "core": span_hashes(sums, core, core - (step - 1) + length).view(np.int64),
                        "full": span_hashes(sums, full, full + count - 1 + length).view(np.int64),
                    }
                )

    return divide


def _compared(parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Of ``parts``: those whose strings all repeat, and one of each text left to divide.

    Sums by core and by text are stored before they are joined, so that Spark can split the
    rows of a core or text that very many documents share.
    """
    cores = parts.groupBy("core").agg(F.count(F.lit(1)).alias("times"), F.min("full").alias("_f1"), F.max("full").alias("_f2")).where("times > 1")
    cores = stored(cores, "repeated-cores")
    repeated = parts.join(cores, "core")
    repeated = stored(repeated.select("row_key", "within", "start", "n", "trigger", "full", (F.col("_f1") != F.col("_f2")).alias("differ")), "repeated-parts")
    discard(cores)
    texts = repeated.groupBy("full").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("row_key", "within", "start", "n", "trigger")).alias("one"), F.max("differ").alias("differ")
    )
    texts = stored(texts, "repeated-texts")
    whole = repeated.join(texts.where("times > 1").select("full"), "full").select("row_key", "start", "n")
    return whole, texts.where("differ").select("one.*")


def repeated_strings(keyed: DataFrame, length: int = LENGTH) -> DataFrame:
    """Where strings that repeat start in the texts (row_key, text), which may be binary: n starts
    from ``start``."""
    parts = stored(keyed.mapInPandas(_first_parts(length), PART), "text-parts")
    found, unsettled = _compared(parts.withColumn("within", F.col("start")))
    discard(parts)
    wanted = unsettled.groupBy("row_key").agg(F.collect_list(F.struct("start", "n", "trigger")).alias("parts"))
    wanted = wanted.select("row_key", F.col("parts.start").alias("starts"), F.col("parts.n").alias("ns"), F.col("parts.trigger").alias("triggers"))
    # Rows that agree in id and text have one key; one of them is enough here.
    cut = keyed.join(wanted, "row_key").mapInPandas(_cut(length), "row_key bigint, start bigint, n bigint, trigger bigint, data binary")
    pieces = stored(cut, "edge-parts")
    for step in STEPS:
        # ``within`` is the start of the piece that a part was divided from.
        whole, unsettled = _compared(pieces.mapInPandas(divided(step, length), f"{PART}, within bigint"))
        found = found.union(whole)
        if step > 1:
            left = unsettled.select("row_key", F.col("within").alias("start"), F.col("start").alias("_start"), F.col("n").alias("_n"), F.col("trigger").alias("_trigger"))
            inside = pieces.join(left, ["row_key", "start"])
            data = F.substring("data", (F.col("_start") - F.col("start") + 1).cast("int"), (F.col("_n") - 1 + length).cast("int"))
            pieces = inside.select("row_key", F.col("_start").alias("start"), F.col("_n").alias("n"), F.col("_trigger").alias("trigger"), data.alias("data"))
    return found


def _covered(size: int, spans: np.ndarray | None) -> np.ndarray:
    """Which of ``size`` bytes lie in ``spans`` (structs of start and size)."""
    change = np.zeros(size + 1, np.int64)
    for span in () if spans is None else spans:
        change[span["start"]] += 1
        change[span["start"] + span["size"]] -= 1
    return np.cumsum(change[:-1]) > 0


@pandas_udf(REMOVED)
def _removed(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """What is left of texts without their spans. Texts without any aren't sent here."""
    rows = []
    for text, found in zip(texts, spans, strict=True):
        if text is None:
            rows.append((None, None, None, None))
            continue
        data = text.encode()
        gone = _covered(len(data), found)
        runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        rows.append((int(gone.sum()), runs, kept, kept.decode(errors="ignore")))
    return pd.DataFrame(rows, columns=REMOVED.names).astype({"n_removed": "Int64", "n_spans": "Int64"})


def _spans(found: DataFrame, length: int) -> DataFrame:
    """(row_key, spans): the repeated bytes of each text that has any."""
    return found.groupBy("row_key").agg(F.collect_set(F.struct("start", (F.col("n") - 1 + length).alias("size"))).alias("spans"))


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.xxhash64(id_col, text_col).alias("row_key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(text_col).alias("text"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per document: ``doc`` (its columns as a struct) and ``repeats``, a struct of
    n_bytes, n_removed, n_spans (runs removed), ``kept``, the bytes that are left, and ``text``,
    the same without characters cut in two."""
    if length < TRIGGER:
        raise ValueError(f"length must be at least {TRIGGER} bytes")
    keyed = _keyed(docs, id_col, text_col)
    return _without_spans(keyed, _spans(repeated_strings(keyed.select("row_key", "text"), length), length)).select("doc", "repeats")


def _without_spans(keyed: DataFrame, spans: DataFrame) -> DataFrame:
    marked = keyed.join(spans, "row_key", "left").withColumn("cut", _removed(F.when(F.col("spans").isNotNull(), F.col("text")), "spans"))
    zero = F.lit(0).cast("bigint")
    return marked.withColumn(
        "repeats",
        F.struct(
            F.coalesce(F.octet_length("text").cast("bigint"), zero).alias("n_bytes"),
            F.coalesce("cut.n_removed", zero).alias("n_removed"),
            F.coalesce("cut.n_spans", zero).alias("n_spans"),
            F.coalesce("cut.kept", F.col("text").cast("binary"), F.lit(b"")).alias("kept"),
            F.coalesce("cut.text", "text").alias("text"),
        ),
    )


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with passages of ``length`` bytes or more that repeat cut out of their texts."""
    cut = remove_repeats(docs, length=length)
    return cut.select(*[F.col("repeats.text") if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def _merged(spans: np.ndarray) -> list[list[int]]:
    """[start, end] of the stretches that overlapping spans form."""
    stretches: list[list[int]] = []
    for start, size in sorted((span["start"], span["size"]) for span in spans):
        if stretches and start <= stretches[-1][1]:
            stretches[-1][1] = max(stretches[-1][1], start + size)
        else:
            stretches.append([start, start + size])
    return stretches


def _long_stretches(length: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def long_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text, spans in batch[["row_key", "text", "spans"]].itertuples(index=False):
                data = bytes_of(text)
                rows += [(key, start, data[start:end]) for start, end in _merged(spans) if end - start >= length]
            yield pd.DataFrame(rows, columns=["whole_key", "offset", "text"]).astype({"whole_key": "int64", "offset": "int64"})

    return long_stretches


def longer_strings(keyed: DataFrame, spans: DataFrame, length: int) -> DataFrame:
    """What ``repeated_strings`` finds for ``length``, given the ``spans`` that repeat at a shorter one.

    Every part of a repeated string repeats too, so only stretches covered by those spans are searched.
    """
    cut = keyed.join(spans, "row_key").mapInPandas(_long_stretches(length), "whole_key bigint, offset bigint, text binary")
    cut = stored(cut.withColumn("row_key", F.xxhash64("whole_key", "offset")), "repeated-stretches")
    found = repeated_strings(cut.select("row_key", "text"), length)
    places = cut.select("row_key", "whole_key", "offset").distinct()
    return found.join(places, "row_key").select(F.col("whole_key").alias("row_key"), (F.col("start") + F.col("offset")).alias("start"), "n")


@pandas_udf(LongType())
def _covered_bytes(spans: pd.Series) -> pd.Series:
    return spans.map(lambda found: 0 if found is None else sum(end - start for start, end in _merged(found)), na_action=None).astype("int64")


def repeats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is removed from each document of the corpus, and a digest of what is left;
    ``passage_bytes`` also counts shorter passages that repeat."""
    keyed = _keyed(read_corpus(spark, tables_dir, "documents").select("doc_id", "text"), "doc_id", "text")
    texts = keyed.select("row_key", "text")
    passages = stored(_spans(repeated_strings(texts, PASSAGE_LENGTH), PASSAGE_LENGTH), "passages")
    spans = _spans(longer_strings(texts, passages, LENGTH), LENGTH)
    both = passages.withColumnRenamed("spans", "passages").join(spans, "row_key", "left")
    cut = _without_spans(keyed, both).withColumn("passage_bytes", _covered_bytes("passages"))
    return cut.select(
        "doc.doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans", F.sha2("repeats.kept", 256).alias("kept_sha256"), "passage_bytes"
    )
