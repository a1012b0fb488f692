"""Main text of made-up pages, and the minimum cut against trying all labellings."""

from __future__ import annotations

import itertools
import random

import pytest

from towerlens.llm import main_text

LONG = "This paragraph is long enough to be taken for the text of an article, with commas, and it ends properly."


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("<nav><a href=/>Home</a></nav>", ""),
        (f"<nav>{LONG}</nav><article><h1>A &amp; B</h1><p>One\n  two&nbsp;three.<p>Four.</article><footer>{LONG}</footer>", "A & B\nOne two three.\nFour."),
        (f'<article><p><b>Never closed.<br><p>{LONG}</article><div class="ad">{LONG}</div>', f"Never closed.\n{LONG}"),
        (f'<article><p>Text.</p><section id="comments"><p>{LONG}</p></section><form>{LONG}<button>Go</button></form></article>', "Text."),
        (f'<body class="has-sidebar"><div class="sidebar"><p>{LONG}</p></div><div><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div></body>', f"{LONG}\nShort.\n{LONG}"),
        (f'<script>var t = "</p>" + "<p>";</script><style>p {{}}</style><!-- <p>{LONG}</p> --><p title="a > b">{LONG}</p>', LONG),
        (f'<div class="cookie-notice">{LONG}</div><div><h2>The title</h2><p>{LONG}</p></div><div><a href=/a>Terms</a> <a href=/b>Imprint</a></div>', f"The title\n{LONG}"),
        ("<article><p>1 < 2 and </b></i> 3 > 2.</article", "1 < 2 and 3 > 2."),
    ],
)
def test_main_text(html, text):
    assert main_text.main_text(html) == text


def test_cut_is_minimal():
    chance = random.Random(4)
    for _ in range(60):
        n = chance.randint(2, 9)
        capacities = [chance.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, chance.uniform(0, 2)) for a, b in itertools.combinations(range(n), 2) if chance.random() < 0.5]

        def cost(kept, capacities=capacities, edges=edges):
            against = sum(max(-c, 0) if k else max(c, 0) for c, k in zip(capacities, kept, strict=True))
            return against + sum(c for a, b, c in edges if kept[a] != kept[b])

        least = min(map(cost, itertools.product([False, True], repeat=n)))
        assert cost(main_text.minimum_cut(capacities, edges)) == pytest.approx(least, abs=1e-6)


def test_long_and_deep_pages_are_read_whole():
    many = f"<p>{LONG}</p><nav>menu</nav>" * 3000
    assert main_text.main_text(many) == "\n".join([LONG] * 3000)
    assert main_text.main_text("<div>" * 50_000 + LONG) == LONG


def test_pages_keep_their_columns(spark):
    pages = spark.createDataFrame([(1, f"<p>{LONG}</p>", "old"), (1, f"<p>{LONG}</p>", "old"), (None, None, None)], "page_id bigint, html string, elements string")
    found = main_text.with_main_text(pages)
    assert found.columns == ["page_id", "html", "elements", "text"]
    assert sorted(r["text"] for r in found.collect()) == ["", LONG, LONG]
    assert main_text.with_main_text(pages.limit(0)).count() == 0
