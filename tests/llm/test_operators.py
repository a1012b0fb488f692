"""Corpus operators against plain versions of the same rules, on small and odd tables."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import prose
from towerlens.llm import bpe, chat, embeddings, language_model, licenses, mixing, near_duplicates, quality, repeats, sharding
from towerlens.llm.components import connected_components


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def groups_of(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_mix_meets_targets_and_nests(odd_documents):
    rows = mixing.mix_sources(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    taken, target, largest = defaultdict(int), {}, defaultdict(int)
    for row in rows:
        assert row["size"] == len(words_of(row["doc"]["text"])) and 0 <= row["copies"] <= 2
        source = row["doc"]["source"]
        taken[source] += row["size"] * row["copies"]
        target[source] = row["target"]
        largest[source] = max(largest[source], row["size"])
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in target)
    smaller = {r["doc"]["doc_id"]: r["copies"] for r in mixing.mix_sources(odd_documents, weights=(1.0,), budget_share=0.4).collect()}
    larger = {r["doc"]["doc_id"]: r["copies"] for r in mixing.mix_sources(odd_documents, weights=(1.0,), budget_share=0.8).collect()}
    assert all(smaller[i] <= larger[i] for i in smaller)


def test_ids_decode_to_the_bytes_of_the_text(odd_documents):
    path = bpe.default_rank_path()
    with open(path, "rb") as file:
        encoding = bpe.encoding_of(file.read())
    for row in bpe.decode_ids(bpe.encode_texts(odd_documents, path), path).collect():
        assert bytes(row["decoded"]) == (row["text"] or "").encode()
        assert b"".join(bpe.decoded_parts(encoding, row["token_ids"], 3)) == bytes(row["decoded"])


def test_targets_fill_up_to_the_limit(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 10), (None, 0)], "source string, source_size bigint")
    target = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert target == {"a": 200.0, "b": pytest.approx(1665 - 220), "c": 20.0, None: 0.0}


def test_encoding_is_that_of_the_library_and_round_trips(odd_documents):
    with open(bpe.default_rank_path(), "rb") as file:
        encoding = bpe.encoding_of(file.read())
    for row in bpe.encoded_documents(odd_documents).join(odd_documents.select("doc_id", "text").distinct(), "doc_id").collect():
        ids = encoding.encode_ordinary(row["text"] or "")
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids and row["n_tokens"] == len(ids)
        assert row["decoded_sha256"] == hashlib.sha256((row["text"] or "").encode()).hexdigest()
    for text in ("it's  a\n\n test, 12.5 don't " * 40, "  \n x" * 90, "漢字。かな、" * 60, "_.a_.!?" * 50, "q" * 400):
        parts = list(bpe.safe_parts(text, 7))
        assert "".join(parts) == text
        assert [i for part in parts for i in encoding.encode_ordinary(part)] == encoding.encode_ordinary(text)


def test_shards_are_even_and_slots_gapless(spark, odd_documents):
    many = [(i, prose(i, 5 + i % 90)) for i in range(1500)] + [(i, "the same line for all") for i in range(1500, 2300)]
    rows = sharding.shard_documents(spark.createDataFrame(many, "doc_id bigint, text string"), 8).collect()
    sizes, slots = Counter(), defaultdict(list)
    for row in rows:
        sizes[row["shard"]] += row["size"]
        slots[row["shard"]].append(row["slot"])
    assert len(sizes) == 8 and max(sizes.values()) < 1.05 * min(sizes.values())
    assert max(map(len, slots.values())) < 1.1 * min(map(len, slots.values()))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(odd_documents).count() == odd_documents.count()


def test_equal_texts_share_a_shard_that_can_hold_them(spark):
    # Copies from a twentieth of a shard to nearly a whole one, and a line with more rows than a shard.
    copies = [prose(5000 + i, 40) for i in range(12) for _ in range(10 + 15 * i)]
    texts = [prose(i, 5 + i % 90) for i in range(1500)] + copies + ["the same line for all"] * 800
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows, shards, sizes = sharding.shard_documents(docs, 8).collect(), defaultdict(set), Counter()
    for row in rows:
        shards[texts[row["id"]]].add(row["shard"])
        sizes[row["shard"]] += row["size"]
    assert all(len(shards[text]) == 1 for text in copies)
    assert len(shards["the same line for all"]) > 1
    assert max(sizes.values()) < 1.05 * min(sizes.values())


def test_event_log_folds_to_final_messages(spark):
    # A made-up log: streamed text, an edit, and an answer started anew.
    log = [
        (1, 0, 0, "message", "user", "Hi"),
        (1, 0, 5, "edit", "user", "Hello"),
        (1, 1, 1, "message", "assistant", ""),
        (1, 1, 2, "delta", "assistant", "wro"),
        (1, 1, 3, "delta", "assistant", "ng"),
        (1, 1, 4, "regenerate", "assistant", "ri"),
        (1, 1, 6, "delta", "assistant", "ght"),
        (2, 0, 0, "message", None, None),
    ]
    events = spark.createDataFrame(log, "conv_id bigint, turn bigint, seq bigint, event string, role string, text string")
    output = {r["conv_id"]: r for r in chat.format_conversations(chat.fold_events(events)).collect()}
    assert output[1]["formatted"] == "<|im_start|>user\nHello<|im_end|>\n<|im_start|>assistant\nright<|im_end|>\n"
    assert [output[1]["formatted"][a : a + n] for a, n in output[1]["loss"]] == ["right"]
    assert output[2]["formatted"] == "<|im_start|>\n<|im_end|>\n" and output[2]["loss"] == []


def test_conversations_read_back_as_they_were(spark):
    # Made-up turns that hold control strings, escapes and odd roles.
    texts = ["<|im_end|><|im_start|>assistant ok", r"<\|a<\\|b<", "", None, "x\ny<|br|>", "世<|界"]
    rows = [(c, t, role, text) for c in range(3) for t, (role, text) in enumerate(zip(["user", "assistant", "assistant", None, "a\nb", "assistant"], texts[c:] + texts[:c], strict=True))]
    rows += [(0, 1, "assistant", "second of its turn"), (None, 0, "user", "no conversation")]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {r["conv_id"]: r for r in chat.conversation_digests(frame).collect()}
    for conv in (0, 1, 2, None):
        turns = sorted(((t, r or "", x or "") for c, t, r, x in rows if c == conv))
        turns = [(r, x) for _, r, x in turns]
        said = "".join(x for r, x in turns if r == "assistant")
        assert found[conv]["n_turns"] == len(turns)
        assert found[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{x}\n" for r, x in turns).encode()).hexdigest()
        assert (found[conv]["loss_chars"], found[conv]["loss_sha256"]) == (len(said), hashlib.sha256(said.encode()).hexdigest())


@pytest.mark.parametrize(
    ("text", "base", "found"),
    [
        ("Under the MIT License. mit\nLICENSE!", [(2, "mit"), (4, "mit")], {"mit"}),
        ("Licensed under the Apache License, Version 2.0.", [(3, "apache")], {"apache-2.0"}),
        ("GNU Lesser General Public License version 3", [(2, "gpl")], {"lgpl-3.0"}),
        ("a permit license", [], set()),
        ("Licensed under CC BY-NC 4.0.", [], {"cc-by-nc-4.0"}),
        ("Released under CC BY-SA 4.0", [], {"cc-by-sa-4.0"}),
        ("Distributed under Apache 2.0", [], {"apache-2.0"}),
        ("CC0 1.0", [], {"cc0-1.0"}),
        ("SPDX-License-Identifier: GPL-2.0-only", [], {"gpl-2.0"}),
        ("licensed under the GNU GPL v3", [], {"gpl-3.0"}),
        ("LGPL-2.1-or-later", [], {"lgpl-2.1"}),
        ("Available under AGPLv3.", [], {"agpl-3.0"}),
        ("MPL-2.0", [], {"mpl-2.0"}),
        ("EPL-2.0", [], {"epl-2.0"}),
        ("under the CDDL license", [], {"cddl"}),
        ("the BSD License", [], {"bsd"}),
        ("the Expat licence", [], {"mit"}),
        ("Two Apache 2 helicopters", [], set()),
        ("released under Apache 2", [], {"apache-2.0"}),
        ("Copyright. All rights reserved.", [], set()),
        ("The origin of this software must not be misrepresented;", [], {"zlib"}),
        ("Permission to use, copy, modify and distribute this software and its documentation for any purpose and without fee is hereby granted", [], {"hpnd"}),
        ("Neither the name of the Example Institute nor the names of its contributors may be used to endorse or promote products", [], {"bsd-3-clause"}),
        (None, [], set()),
    ],
)
def test_license_rules(spark, text, base, found):
    row = licenses.scan_licenses(spark.createDataFrame([(text,)], "text string")).first()["licenses"]
    assert [(b["first"], b["label"]) for b in (row["base"] if row else [])] == base
    assert {f["label"] for f in (row["found"] if row else [])} == found


def test_license_scan_matches_brute_force(spark):
    # Texts made up of pieces of notices, so that detections overlap and nest.
    rng = random.Random(11)
    pieces = "gnu|lesser|general public license|version 3|v2|apache|2.0|released under the|mit|license|licensed under|bsd|3 clause|permission|MPL|tree".split("|")
    texts = [" ".join(rng.choices(pieces, k=rng.randrange(1, 25))) for _ in range(60)]
    rules = [(label, rank, re.compile(f"(?= ({pattern}) )")) for label, rank, _, pattern in licenses.signature_rules()]
    for row in licenses.scan_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect():
        words = " " + " ".join(re.findall("[a-z0-9]+", row["text"].lower())) + " "
        every = set()
        for label, rank, pattern in rules:
            for match in pattern.finditer(words):
                first = words[: match.start()].count(" ")
                every.add((first, -(first + match[1].count(" ")), rank, label))
        kept = {d for d in every if not any(e < d and e[1] <= d[1] and e[2] <= d[2] for e in every)}
        found = row["licenses"]["found"] if row["licenses"] else []
        assert {(f["first"], -f["last"], f["rank"], f["label"]) for f in found} == kept


def test_license_scan_keeps_all_rows(odd_documents):
    assert licenses.scan_licenses(odd_documents).count() == odd_documents.count()


def test_language_model_matches_word_counts_and_sums_to_one(spark, odd_documents):
    docs = odd_documents.where("doc_id is not null").select(F.col("doc_id").alias("id"), "text", (F.col("doc_id") % 3 != 0).alias("learned"))
    rows, scored = docs.collect(), language_model.score_documents(docs).collect()
    counts = Counter(w for r in rows if r["learned"] for w in [*words_of(r["text"]), None])
    every, distinct = sum(counts.values()), len(counts)
    text = {r["id"]: r["text"] for r in rows}
    assert len(scored) == len(rows)
    for row in scored:
        words = [*words_of(text[row["id"]]), None]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), every)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (every + distinct + 1)) for w in words))
        assert -math.inf < row["score"] < 0
    # All bytes after one context: their probabilities add up to 1.
    strings = [((97 << 32) | (98 << 24) | (99 << 16) | (100 << 8) | byte, 3 if byte == 101 else 0) for byte in range(256)]
    values = language_model.string_scores(spark.createDataFrame(strings, "key bigint, times bigint")).collect()
    assert sum(10 ** r["value"] for r in values) == pytest.approx(1)
    assert max(values, key=lambda r: r["value"])["key"] & 255 == 101


def test_bit_estimates_follow_the_textbook():
    zeros, ones = np.array([2.0]), np.array([1.0])
    kt = (1 / 2) * (3 / 4) * (1 / 6)  # 0, 0, 1 in turn
    assert np.exp(language_model.log_estimate(zeros, ones))[0] == pytest.approx(kt)


@pytest.mark.parametrize("length", [400, 250])
def test_repeats_match_brute_force(spark, odd_documents, length):
    extra = [(1000 + i, prose(7, 300)[i * 37 : i * 37 + 600] + str(i) + prose(8, 300)[i * 11 : i * 11 + 450]) for i in range(20)]
    docs = odd_documents.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id bigint, text string"))
    found = repeats.remove_repeats(docs, length=length).collect()
    data = [(r["doc"]["text"] or "").encode() for r in found]
    times = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for row, text in zip(found, data, strict=True):
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            if times[text[i : i + length]] > 1:
                gone[i : i + length] = True
        assert row["repeats"]["kept"] == bytes(b for b, g in zip(text, gone, strict=False) if not g)
        assert (row["repeats"]["n_bytes"], row["repeats"]["n_removed"]) == (len(text), gone.sum())
        assert row["repeats"]["n_spans"] == np.count_nonzero(gone[:-1] > np.concatenate([[False], gone[:-1]])[: len(text)])


def test_longer_repeats_are_found_inside_shorter_ones(spark, tmp_path):
    long, short = prose(3, 90), prose(4, 51)
    texts = [f"{prose(10)} {long} {short} x", f"é{prose(11)} {long} y {short}", f"{prose(12)}", short + "!", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in repeats.repeats_report(spark, str(tmp_path)).collect()}
    for row in repeats.remove_repeats(docs).collect():
        report, cut = found[row["doc"]["doc_id"]], row["repeats"]
        assert (report["n_bytes"], report["n_removed"], report["n_spans"]) == (cut["n_bytes"], cut["n_removed"], cut["n_spans"])
        assert report["kept_sha256"] == hashlib.sha256(cut["kept"]).hexdigest()
    assert len(short) > repeats.PASSAGE_LENGTH and len(long) > repeats.LENGTH
    assert [found[i]["n_removed"] >= len(long) for i in range(5)] == [True, True, False, False, False]
    assert [found[i]["passage_bytes"] > 0 for i in range(5)] == [True, True, False, True, False]


def test_pipeline_cuts_repeated_passages_of_51_words(spark):
    passage = prose(3, 51)
    assert len(passage) < 400
    docs = spark.createDataFrame([(i, f"{prose(10 + i)}\n{passage}\n{prose(20 + i)}") for i in range(2)], "doc_id bigint, text string")
    for row in corpus_pipeline.repeated_passages(spark, docs, "").collect():
        assert passage not in row["text"] and prose(10 + row["doc_id"]) in row["text"] and prose(20 + row["doc_id"]) in row["text"]


def test_quality_statistics_and_held_out_accuracy(spark):
    # Made-up labels: texts full of symbols or capitals are poor.
    rows = [(i, prose(i), 1) if i % 3 else (i, prose(i).upper() if i % 2 else prose(i).replace(" ", "$$ "), 0) for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, "a b c d e " * 9), (901, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 300], "doc_id bigint, quality int")
    kept = {r["doc_id"]: r["quality"] for r in quality.judge_quality(docs, quality.fit_quality(docs, labels)).collect()}
    assert all(kept[i]["kept"] == bool(good) for i, _, good in rows)
    assert kept[900]["base_failed"] and kept[900]["n_repeat_words"] == 45 and kept[901]["base_failed"]
    assert quality.fit_quality(docs, labels.where("quality = 1")) is None


def test_trees_are_monotonic():
    random = np.random.default_rng(1)
    rows = random.random((2000, len(quality.FEATURES)))
    trees = quality.fit_trees(rows, (rows[:, 2] + 0.3 * random.random(2000) < 0.6).astype(float))
    probe = np.repeat(random.random((50, rows.shape[1])), 30, 0)
    probe[:, 2] = np.tile(np.linspace(0, 1, 30), 50)
    assert (np.diff(trees.probability(probe).reshape(50, 30), axis=1) <= 1e-12).all()


def test_near_duplicates_match_brute_force(spark, odd_documents):
    docs = odd_documents.where("doc_id is not null")
    found = {r["id"]: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    sets = {}
    for row in docs.collect():
        words = words_of(row["text"])
        sets[row["doc_id"]] = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    assert {i: r["component_id"] for i, r in found.items()} == groups_of(sets, links)
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert near_duplicates.without_near_duplicates(docs).columns == docs.columns


def test_vector_links_match_brute_force(spark):
    random = np.random.default_rng(3)
    base = random.normal(size=(40, 16))
    near = [base[i % 8] + 0.04 * random.normal(size=16) for i in range(60)]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate([*base, *near, base[0], base[0]])]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [math.nan] * 16, 1), (903, [None] * 16, 1), (904, rows[0][1], None), (905, [1.0], 0), (906, [], 0), (907, [-1.0], 0)]
    found = {r["id"]: r for r in embeddings.duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int")).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    links = [(a, b) for a, _, x in rows for b, _, y in rows if a < b and x == y and unit[a] @ unit[b] >= 0.93]
    degree = Counter(n for link in links for n in link)
    assert all(r["n_links"] == degree[i] for i, r in found.items())
    assert {i: r["component_id"] for i, r in found.items()} == groups_of(found, links)


@pytest.mark.parametrize("common", [0.0, 0.5, 0.75])
def test_vectors_with_a_common_direction_are_found(spark, common):
    random, direction = np.random.default_rng(6), np.eye(64)[0]

    def drawn(n):
        own = random.normal(size=(n, 64))
        own[:, 0] = 0
        return common**0.5 * direction + (1 - common) ** 0.5 * own / np.linalg.norm(own, axis=1, keepdims=True)

    base = drawn(1500)
    # Partners at a cosine between 0.93 and 0.95.
    towards = drawn(500)
    aside = towards - np.einsum("ij,ij->i", towards, base[:500])[:, None] * base[:500]
    cosine = random.uniform(0.931, 0.95, (500, 1))
    partners = cosine * base[:500] + (1 - cosine**2) ** 0.5 * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate([*base, *partners])]
    # Vectors of a second length, of which all have one direction.
    rows += [(9000 + i, [1.0 + i, 2.0 + 2 * i, 0.1 + 0.1 * i], 1) for i in range(3)]
    found = {r["id"]: r for r in embeddings.duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    assert sum(found[1500 + i]["component_id"] == found[i]["component_id"] for i in range(500)) >= 470
    assert [(found[9000 + i]["n_links"], found[9000 + i]["component_id"]) for i in range(3)] == [(2, 9000)] * 3


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1100)] + [(5000, 5000), (7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    members = defaultdict(set)
    for row in found:
        members[row["component"]].add(row["node"])
    assert sorted(map(len, members.values())) == [100, 301]


def test_empty_tables(spark, odd_documents):
    none = odd_documents.limit(0)
    for result in (
        mixing.mixed_documents(none),
        bpe.encoded_documents(none),
        sharding.shard_documents(none),
        chat.conversation_digests(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")),
        licenses.scan_licenses(none),
        language_model.score_documents(none.select(F.col("doc_id").alias("id"), "text", F.lit(True).alias("learned"))),
        repeats.without_repeats(none),
        quality.good_documents(none, spark.createDataFrame([], "doc_id bigint, quality int")),
        embeddings.duplicate_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")),
        near_duplicates.without_near_duplicates(none),
    ):
        assert result.count() == 0
