"""The main text of web pages, separated from boilerplate by a minimum cut.

A page's markup is read into blocks of text and the tree of elements around them. Each block is judged
by itself first: by the elements and class names it stands in, the share of its text inside links, its
length and its punctuation. The verdicts become capacities from the source (main text) and to the sink
(boilerplate). Neighbouring blocks and elements with their parents are tied by smoothness edges, so a
short paragraph between long ones goes with them. The minimum cut, found by maximum flow, is the labelling
that contradicts the verdicts and separates related blocks least.

Defined results: null or empty pages, and pages without main text, give an empty text; unclosed and
stray tags are tolerated as browsers do; repeated rows give equal results; other columns pass through.
Pages are read whole, in time that grows with their length.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from towerlens.llm.tables import read_corpus

# Elements whose content is never read as text.
UNREAD = "script style title textarea iframe noscript template svg math object select noframes noembed xmp head canvas audio video".split()
VOID = frozenset("area base br col embed hr img input link meta source track wbr param".split())
# Elements that stay inside a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br img input".split()
)
# An element of these closes an open one of the names after it, unless a container stands between.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
CONTAINERS = frozenset("ul ol dl table tbody thead tfoot menu body html article section main aside nav".split())

# Elements whose names tell about the page ("has-sidebar") rather than about their text.
WHOLE = frozenset("html body main article".split())

# Evidence for main text (positive) and boilerplate (negative).
TAG_EVIDENCE = {"article": 4.0, "main": 3.0, "nav": -9.0, "aside": -9.0, "footer": -7.0, "header": -5.0, "form": -9.0, "button": -9.0, "menu": -7.0, "dialog": -9.0, "address": -3.0}
ROLE_EVIDENCE = {"navigation": -9.0, "banner": -7.0, "contentinfo": -9.0, "complementary": -9.0, "search": -9.0, "dialog": -9.0, "alert": -9.0, "main": 3.0, "article": 4.0}
# Words in class names and ids.
NAMES_OF_BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|comments?|commentlist|disqus|repl(?:y|ies)|respond|sidebar|side|widgets?|nav|navbar|navigation|menu|breadcrumbs?|"
    r"footer|masthead|topbar|cookies?|consent|gdpr|notices?|notification|alert|popup|modal|overlay|newsletter|subscribe|subscription|signup|login|shar(?:e|ing)|social|related|recommend\w*|"
    r"(?:site|page|top|global)-?header|teasers?|pagination|pager|copyright|legal|disclaimer|toolbar|search|skip)(?:$|[\s_-])",
    re.I,
)
NAMES_OF_MAIN_TEXT = re.compile(r"(?:^|[\s_-])(?:article|articlebody|content|entry|post|story|text|body|main)(?:$|[\s_-])", re.I)
NAME_EVIDENCE = {"boilerplate": -9.0, "main text": 2.0}
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.I)
# Capacity of the edges between neighbouring blocks, whose elements have one parent or not, between a
# block and its element, and between an element and its parent.
SIBLING_EDGE, NEXT_EDGE, BLOCK_EDGE, PARENT_EDGE = 0.4, 0.1, 0.8, 0.3

# Comments, elements that aren't read, tags and declarations. Quoted values may hold ">".
MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<({'|'.join(UNREAD)})(?=[\s/>])[^>]*+>.*?(?:</\1(?=[\s/>])[^>]*+>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|[^>]*+(?:>|\Z))"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.I | re.S,
)
NAMED_VALUES = re.compile(r"(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
SENTENCE_END = re.compile(r"[.!?…。！？:;\"”»)][\"'”»)]*$")


@dataclass
class Page:
    """Blocks of text in page order. ``parent`` gives for each element the one around it; element
    0 is the page."""

    texts: list[str] = field(default_factory=list)
    link_shares: list[float] = field(default_factory=list)
    elements: list[int] = field(default_factory=list)
    headings: list[bool] = field(default_factory=list)
    parent: list[int] = field(default_factory=lambda: [0])
    evidence: list[float] = field(default_factory=lambda: [0.0])


def element_evidence(tag: str, attributes: str) -> float:
    """What an element's name and attributes say about the text in it."""
    found = TAG_EVIDENCE.get(tag, 0.0)
    if len(attributes) > 1:
        if HIDDEN.search(attributes):
            return -9.0
        for name, *values in NAMED_VALUES.findall(attributes):
            value = "".join(values)
            if name.lower() == "role":
                found += ROLE_EVIDENCE.get(value.lower(), 0.0)
            elif NAMES_OF_BOILERPLATE.search(value) and tag not in WHOLE:
                found += NAME_EVIDENCE["boilerplate"]
            elif NAMES_OF_MAIN_TEXT.search(value):
                found += NAME_EVIDENCE["main text"]
    return found


def read_page(html: str) -> Page:
    """The blocks and elements of a page."""
    page, pieces, size, in_links = Page(), [], 0, 0
    # Open elements: name and number; those inside a block have the number of the element around.
    stack: list[tuple[str, int]] = [("", 0)]
    open_tags: dict[str, int] = {}

    def end_block() -> None:
        nonlocal size, in_links
        if size:
            text = " ".join("".join(pieces).split())
            if text:
                page.texts.append(text)
                page.link_shares.append(in_links / size)
                page.elements.append(stack[-1][1])
                page.headings.append(any(open_tags.get(h) for h in ("h1", "h2", "h3", "h4", "h5", "h6")))
        pieces.clear()
        size = in_links = 0

    def close(depth: int) -> None:
        while len(stack) > depth:
            open_tags[stack.pop()[0]] -= 1

    def open_depth(names: Iterable[str], stops: frozenset[str] | None) -> int:
        """Where the innermost open element of these names stands; 0 if a stop comes before it."""
        if any(open_tags.get(name) for name in names):
            for depth in range(len(stack) - 1, 0, -1):
                tag = stack[depth][0]
                if tag in names:
                    return depth
                if tag in stops if stops is not None else tag not in INLINE:
                    return 0
        return 0

    def add_text(text: str) -> None:
        nonlocal size, in_links
        if text:
            text = unescape(text) if "&" in text else text
            pieces.append(text)
            shown = len(text) - text.count(" ")
            size += shown
            in_links += shown if open_tags.get("a") else 0

    end = 0
    for markup in MARKUP.finditer(html):
        add_text(html[end : markup.start()])
        end = markup.end()
        if not markup[3]:
            continue
        tag, attributes = markup[3].lower(), markup[4]
        if tag in INLINE:
            if tag == "br":
                pieces.append(" ")
            elif tag in VOID:
                continue
            elif not markup[2]:
                if tag == "a" and (depth := open_depth(("a",), None)):
                    close(depth)
                stack.append((tag, stack[-1][1]))
                open_tags[tag] = open_tags.get(tag, 0) + 1
            elif depth := open_depth((tag,), None):
                close(depth)
            continue
        end_block()
        if tag in VOID:
            continue
        if markup[2]:
            if depth := open_depth((tag,), frozenset()):
                close(depth)
            continue
        if depth := open_depth(("p",), None):
            close(depth)
        if tag in CLOSES:
            while depth := open_depth(CLOSES[tag], CONTAINERS):
                close(depth)
        around = stack[-1][1]
        page.parent.append(around)
        page.evidence.append(element_evidence(tag, attributes))
        stack.append((tag, len(page.parent) - 1))
        open_tags[tag] = open_tags.get(tag, 0) + 1
    add_text(html[end:])
    end_block()
    return page


def block_costs(page: Page) -> list[float]:
    """For each block the evidence for main text (positive) or boilerplate (negative): what stands
    around it, boilerplate outweighing all else, and its own looks."""
    good, bad = [0.0], [0.0]
    for parent, evidence in zip(page.parent[1:], page.evidence[1:], strict=True):
        good.append(max(good[parent], evidence))
        bad.append(min(bad[parent], evidence))
    costs = []
    for text, links, element, heading in zip(page.texts, page.link_shares, page.elements, page.headings, strict=True):
        words = text.count(" ") + 1
        looks = min(words, 40) / 10 - 1.2 + (0.7 if SENTENCE_END.search(text[-4:]) else -0.5) - 5 * max(links - 0.3, 0) + 1.5 * heading
        costs.append(max(looks, -2.5 if links < 0.9 else -4.0) + good[element] + bad[element])
    return costs


def minimum_cut(capacities: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source in a minimum cut. A positive capacity comes from the source,
    a negative one goes to the sink; edges hold their capacity both ways.

    Flow takes shortest paths, all of one length at a time.
    """
    least = 1e-9
    excess = [max(c, 0.0) for c in capacities]
    room = [max(-c, 0.0) for c in capacities]
    ends: list[int] = []
    left: list[float] = []
    around: list[list[int]] = [[] for _ in capacities]
    for a, b, capacity in edges:
        around[a].append(len(ends))
        around[b].append(len(ends) + 1)
        ends += (b, a)
        left += (capacity, capacity)
    while True:
        level = [-1] * len(capacities)
        waiting = deque(node for node, e in enumerate(excess) if e > least)
        for node in waiting:
            level[node] = 0
        reached = False
        while waiting:
            node = waiting.popleft()
            reached = reached or room[node] > least
            for edge in around[node]:
                if left[edge] > least and level[ends[edge]] < 0:
                    level[ends[edge]] = level[node] + 1
                    waiting.append(ends[edge])
        if not reached:
            return [at >= 0 for at in level]
        following = [0] * len(capacities)
        for start in [node for node, e in enumerate(excess) if e > least]:
            path, node = [], start
            while excess[start] > least:
                if room[node] > least:
                    flow = min([excess[start], room[node], *[left[edge] for edge in path]])
                    excess[start] -= flow
                    room[node] -= flow
                    for edge in path:
                        left[edge] -= flow
                        left[edge ^ 1] += flow
                    path, node = [], start
                    continue
                while following[node] < len(around[node]):
                    edge = around[node][following[node]]
                    if left[edge] > least and level[ends[edge]] == level[node] + 1:
                        path.append(edge)
                        node = ends[edge]
                        break
                    following[node] += 1
                else:
                    if not path:
                        break
                    node = ends[path.pop() ^ 1]
                    following[node] += 1


def main_text(html: str | None) -> str:
    """The main text of one page, a line for each block."""
    page = read_page(html or "")
    costs = block_costs(page)
    if not costs or max(costs) <= 0:
        return ""
    if min(costs) < 0:
        # Blocks come first, then the elements that hold them, up to the page.
        n, number, edges = len(costs), {}, []
        for block, element in enumerate(page.elements):
            inner, capacity = block, BLOCK_EDGE
            while element not in number:
                number[element] = n + len(number)
                edges.append((inner, number[element], capacity))
                inner, capacity = number[element], PARENT_EDGE
                if element == 0:
                    break
                element = page.parent[element]
            else:
                edges.append((inner, number[element], capacity))
            if block:
                siblings = page.parent[page.elements[block - 1]] == page.parent[page.elements[block]]
                edges.append((block - 1, block, SIBLING_EDGE if siblings else NEXT_EDGE))
        chosen = minimum_cut(costs + [0.0] * len(number), edges)
        return "\n".join(text for text, kept in zip(page.texts, chosen, strict=False) if kept)
    return "\n".join(page.texts)


@pandas_udf(StringType())
def extracted(pages: pd.Series) -> pd.Series:
    return pages.map(main_text, na_action=None)


def with_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each as ``text_col``."""
    return pages.withColumn(text_col, extracted(html_col))


def pages_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page of the corpus."""
    pages = with_main_text(read_corpus(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))
