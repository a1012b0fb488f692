"""Periodic runs against a search over all places and periods."""

from __future__ import annotations

import random

from towerlens.llm import periodic_runs
from towerlens.llm.periodic_runs import LEAST_TURNS, LEAST_WORDS


def all_runs(words):
    """Every (start, length, period), by trying all periods."""
    found, n = {}, len(words)
    for period in range(1, n // LEAST_TURNS + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(LEAST_WORDS, LEAST_TURNS * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_texts():
    """Random words of small vocabularies with repetitions of many periods, also inside and next
    to each other."""
    chance = random.Random(11)
    for case in range(160):
        words = [chance.choice("ab" if case % 3 else "abcdefgh") for _ in range(chance.randint(0, 60))]
        for _ in range(case % 4):
            turn = [chance.choice("abcdef") for _ in range(chance.choice([1, 2, 3, 5, 7, 8, 9, 15, 16, 17, 31, 40]))]
            size = int(len(turn) * chance.uniform(2.5, 7))
            words += (turn * 8)[:size] + [chance.choice("abcxyz") for _ in range(chance.randint(0, 9))]
        yield words
    yield ["a"] * 1000
    yield (["a"] * 30 + ["b"]) * 9
    yield [str(i % 700) for i in range(2500)]


def test_runs_match_a_search_over_all_periods(spark):
    texts = list(made_up_texts())
    docs = spark.createDataFrame([(i, "\n ".join(words), "x") for i, words in enumerate(texts)], "doc_id bigint, text string, runs string")
    found = {row["doc"]["doc_id"]: row for row in periodic_runs.collapse_runs(docs).collect()}
    assert len(found) == len(texts)
    for i, words in enumerate(texts):
        runs = all_runs(words)
        assert [tuple(run) for run in found[i]["runs"]] == runs, words
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert found[i]["collapsed"] == " ".join(word for at, word in enumerate(words) if at not in gone)


def test_odd_rows(odd_documents):
    rows = periodic_runs.collapse_runs(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert all(row["runs"] == [] and row["collapsed"] == " ".join((row["doc"]["text"] or "").encode().split() and row["doc"]["text"].split()) for row in rows if "=-" not in (row["doc"]["text"] or ""))
    assert periodic_runs.without_runs(odd_documents).columns == odd_documents.columns
    assert periodic_runs.without_runs(odd_documents.limit(0)).count() == 0


def test_run_with_the_most_turns(spark):
    text = " ".join(["a b c d e f g h"] * 4 + ["x"] + ["p q r"] * 9 + ["y"] + ["p q r"] * 9)
    row = periodic_runs.run_digests(spark.createDataFrame([(1, text), (2, None)], "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert tuple(row[0])[:6] == (1, 3, 33, 27, 3, 9000)
    assert tuple(row[1])[:6] == (2, 0, None, None, None, None)
