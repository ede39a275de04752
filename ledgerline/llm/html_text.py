"""Main text of web pages by minimum-cut labelling.

A page is cut into text blocks. A linear classifier gives each block the cost of
calling it boilerplate and of calling it content; these are the capacities of its
edges to the two terminals. Blocks that follow each other, and more so those with
a near common ancestor, are tied by smoothness edges. The minimum cut parts
content from boilerplate at the least total cost.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import read_table

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?][^>]*>", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements without text of the page, and where each ends. A page that ends within one
#: of ``RAW`` has no more markup, as in browsers; without their end tag, others are ordinary elements.
RAW = frozenset("script style title textarea iframe".split())
HIDDEN = {tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE)
          for tag in (*RAW, "noscript", "template", "select", "svg", "object")}
#: Elements that stand within a line of text; all others part blocks.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q "
                   "ruby rt rp s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold one block each; blocks in the same element around them are siblings.
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li pre blockquote".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: What an enclosing element says about its text: above 0 for content. Names count
#: with the element itself, and the innermost element that says anything decides.
ELEMENTS = {"article": 4.0, "main": 3.0, "nav": -8.0, "footer": -8.0, "aside": -8.0, "form": -8.0, "menu": -8.0,
            "button": -8.0, "header": -4.0, "dialog": -8.0}
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs byline comment comments consent cookie cookies "
    "disclaimer footer form header login menu modal nav navbar navigation newsletter notice notices pager pagination "
    "popup promo promotion reader readers related replies reply respond search share sharing sidebar signup skip social "
    "sponsor sponsored subscribe subscription tags toolbar widget".split())
CONTENT_NAMES = frozenset("article body content entry main post story text".split())
NAMED_BOILERPLATE, NAMED_CONTENT = -8.0, 2.0

#: Weights of a block's own features: a constant, share of its text in links,
#: length (in hundreds of characters, 3 at most), and whether it ends a sentence.
CONSTANT, LINKED, LENGTH, SENTENCE = -1.0, -4.0, 1.0, 0.5
#: What a heading adds, by its tag.
HEADINGS = {"h1": 2.0, "h2": 0.5, "h3": 0.5}
#: Smoothness between neighbours: for any, and more for a common parent.
ADJACENT, SIBLINGS = 0.3, 0.7


class TextBlock(NamedTuple):
    text: str
    #: Evidence of the innermost telling element around it.
    place: float
    #: Share of the text that is in links.
    linked: float
    #: Number of the element that holds it and its siblings, in page order.
    parent: int
    #: What the parent adds as a heading.
    heading: float = 0.0


def _evidence(tag: str, attributes: str) -> float:
    """What an element says about its text.

    A whole name such as ``comments`` or ``article`` outweighs one that is part of a
    longer name, as in ``share-on``: themes put many of those on any element.
    """
    known = ELEMENTS.get(tag, 0.0)
    if not attributes or tag in ("html", "body"):
        return known
    names = [[p.lower() for p in _PART.findall(x)] for value in _NAMES.findall(attributes) for x in value.split()]
    whole = {n[0] for n in names if len(n) == 1}
    parts = {p for n in names for p in n}
    if not BOILERPLATE_NAMES.isdisjoint(whole - {"header"}):
        return NAMED_BOILERPLATE
    if known > 0 or not CONTENT_NAMES.isdisjoint(whole) and not known:
        return max(known, NAMED_CONTENT)
    if not BOILERPLATE_NAMES.isdisjoint(parts - {"header"}):
        return NAMED_BOILERPLATE
    if "header" in parts:
        return ELEMENTS["header"]
    return known or (0.0 if CONTENT_NAMES.isdisjoint(parts) else NAMED_CONTENT)


def text_blocks_of(page: str) -> list[TextBlock]:
    """The text blocks of a page in order, with references decoded and white space folded."""
    blocks: list[TextBlock] = []
    parts: list[str] = []
    linked, in_link, opened = 0, 0, 0
    stack: list[tuple[str, float, int]] = [("", 0.0, 0)]  # tag, evidence, number

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            tag, place, number = stack[-1]
            blocks.append(TextBlock(text, place, min(1.0, linked / len(text)),
                                    stack[-2][2] if tag in PARAGRAPHS else number, HEADINGS.get(tag, 0.0)))
        parts.clear()
        linked = 0

    at, form_end = 0, 0
    still_open: Counter[str] = Counter()
    unclosed = set()  # hidden elements without an end tag in the rest of the page
    while token := _TOKEN.search(page, at):
        text = page[at:token.start()]
        at = token.end()
        if text:
            parts.append(text)
            linked += len(text.strip()) if in_link else 0
        if token[2] is None:
            continue
        closing, tag = token[1], token[2].lower()
        if tag in HIDDEN and not closing:
            if token[3].endswith("/"):
                continue
            end = None if tag in unclosed else HIDDEN[tag].search(page, at)
            if end or tag in RAW:
                at = end.end() if end else len(page)
                continue
            unclosed.add(tag)
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                in_link = 0 if closing else 1
            continue
        close_block()
        if tag in VOID or tag == "head":  # the head's end tag may be left out; all it holds is hidden or void
            continue
        if closing:
            while still_open[tag]:
                last = stack.pop()[0]
                still_open[last] -= 1
                if last == tag:
                    break
        else:
            if tag in ("p", "li", "td", "th", "tr", "dt", "dd", "option") and stack[-1][0] == tag:
                still_open[stack.pop()[0]] -= 1  # its end tag was left out
            opened += 1
            still_open[tag] += 1
            own = _evidence(tag, token[3])
            if tag == "form":
                if form_end <= at:
                    form_end = page.find("</form", at) if form_end >= 0 else -1
                if (form_end if form_end > 0 else len(page)) - at > len(page) / 2:
                    own = 0.0  # some frameworks wrap the whole page
            inner = stack[-1][1]
            # Within boilerplate, only an article or main part is content again.
            # A header within an article is the article's own.
            stack.append((tag, own if own < 0 and not (inner > 0 and own == ELEMENTS["header"])
                          or own > 0 and (inner >= 0 or tag in ("article", "main")) else inner, opened))
    parts.append(page[at:])
    close_block()
    return blocks


def content_evidence(block: TextBlock) -> float:
    """Cost of calling the block boilerplate, less that of calling it content."""
    return CONSTANT + block.place + block.heading + LINKED * block.linked + LENGTH * min(3.0, len(block.text) / 100) \
        + SENTENCE * (block.text[-1] in ".!?:;\"'»”")


def minimum_cut(evidence: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes lie on the source's side of the minimum cut.

    Node i is tied to the source by ``evidence[i]`` if that is positive, else to
    the sink by its opposite. Each flow goes along the shortest open way to a node
    with room to the sink. Nodes from which none is left are cut off for good, so
    each is searched in vain once.
    """
    rest: list[dict[int, float]] = [{} for _ in evidence]
    for a, b, strength in ties:
        rest[a][b] = rest[a].get(b, 0.0) + strength
        rest[b][a] = rest[b].get(a, 0.0) + strength
    excess = list(evidence)
    cut_off = [False] * len(evidence)
    for start in range(len(excess)):
        while excess[start] > 1e-12 and not cut_off[start]:
            came, queue, end = {start: start}, deque([start]), -1
            while queue and end < 0:
                node = queue.popleft()
                for other, room in rest[node].items():
                    if room > 1e-12 and other not in came and not cut_off[other]:
                        came[other] = node
                        if excess[other] < -1e-12:
                            end = other
                            break
                        queue.append(other)
            if end < 0:
                for node in came:
                    cut_off[node] = True
                break
            way, node = [], end
            while node != start:
                way.append((came[node], node))
                node = came[node]
            flow = min(excess[start], -excess[end], *(rest[a][b] for a, b in way))
            for a, b in way:
                rest[a][b] -= flow
                rest[b][a] += flow
            excess[start] -= flow
            excess[end] += flow
    return cut_off


def main_text(page: str | None) -> str:
    """The content blocks of a page, joined by line feeds; empty for null or a page without content."""
    blocks = text_blocks_of(page or "")
    ties = [(i, i + 1, ADJACENT + SIBLINGS * (a.parent == b.parent))
            for i, (a, b) in enumerate(zip(blocks, blocks[1:], strict=False))]
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):  # siblings parted by other elements
        if last.get(block.parent, i - 1) != i - 1:
            ties.append((last[block.parent], i, SIBLINGS))
        last[block.parent] = i
    kept = minimum_cut([content_evidence(b) for b in blocks], ties)
    return "\n".join(b.text for b, keep in zip(blocks, kept, strict=True) if keep)


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text`` and ``n_chars`` (its code points) in place of ``html_col``.

    Columns of ``pages`` named ``text`` or ``n_chars`` are replaced.
    """
    @F.arrow_udf("string")
    def extracted(some: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in some], pa.string())

    return pages.withColumn("text", extracted(html_col)).withColumn("n_chars", F.length("text").cast("long")) \
        .drop(*({html_col} - {"text"}))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of the ``pages`` table."""
    return extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
