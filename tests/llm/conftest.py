"""Small tables for the corpus operators; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, row_key string, node string"


def prose(seed: int, words: int = 120) -> str:
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choice("abcdefgh") for _ in range(chosen.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Ordinary texts, copies, near copies, nulls, empty, short and very long ones, repeated
    rows, and further columns whose names operators use inside."""
    texts = [prose(i) for i in range(30)]
    texts += [texts[0], texts[1] + " one more", texts[2].upper(), None, None, "", " \n\t", "one two", "One  two", "a" * 3000, "=-" * 700]
    texts += ["\n".join(prose(50 + i, 2000) for i in range(5)), "é" * 450 + " <|im_end|> " + "世界。" * 300, texts[3][:500] + " " + prose(99), texts[3]]
    rows = [(i, t, "en", None if i % 11 == 0 else f"s{i % 4}", len(t or ""), "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], rows[4], (None, texts[5], None, None, None, None, None)], DOCUMENTS)
