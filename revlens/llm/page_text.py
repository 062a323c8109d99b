"""Main text of web pages by belief propagation over their element trees.

Each element of a page is content or not. What an element and its parent look
like (tag, words of class, id and role, share of linked text) speaks for one or
the other, and so does what the parent is, since content holds content. Sum-product
messages up and down the tree give the probability of each element; text whose
element is content more likely than not is the main text. All factors are
counted in labelled pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from revlens.llm.labelled_pages import LABELLED_PAGES

INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub "
             "sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Never shown as text, or only as part of a control.
HIDDEN = set("head script style noscript template iframe object svg canvas select textarea button title".split())
# An open element of the first kind ends where one of the second kind begins.
ENDED_BY = {
    "p": set("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
             "main nav ol p pre section table ul".split()),
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"}, "option": {"option"}, "head": {"body"},
}
SCOPES = set("article aside body div footer header main nav ol section table td ul".split())


class Element:
    __slots__ = ("tag", "words", "parent", "text", "linked", "label", "odds", "up", "content")

    def __init__(self, tag: str, words: frozenset, parent: int, label: bool | None):
        self.tag, self.words, self.parent, self.label = tag, words, parent, label
        self.text = self.linked = 0
        self.odds = self.up = self.content = 0.0


class Tree(HTMLParser):
    """The block elements of a page in page order, and its pieces of text with
    the element that holds each; inline markup belongs to the text around it."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("page", frozenset(), -1, None)]
        self.pieces: list[tuple[int, str]] = []
        self.open = [("page", 0)]
        self.hidden = self.links = 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            if tag in ("br", "hr", "img", "input"):
                self.pieces.append((self.open[-1][1], " "))
            return
        if tag not in INLINE:
            self._end_implied(tag)
        parent = self.open[-1][1]
        if tag in INLINE:
            self.links += tag == "a"
            self.open.append((tag, parent))
            return
        marks = dict(attrs)
        words = re.findall("[a-z]{2,}", " ".join(marks.get(k) or "" for k in ("class", "id", "role")).lower())
        label = {"yes": True, "no": False}.get(marks.get("data-main"), self.elements[parent].label)
        self.elements.append(Element(tag, frozenset(words), parent, label))
        self.open.append((tag, len(self.elements) - 1))
        self.hidden += tag in HIDDEN
        self.pieces.append((parent, " "))

    def _end_implied(self, tag):
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.open[depth][0]
            if tag in ENDED_BY.get(name, ()):
                self._end(depth)
                return
            if name in SCOPES:
                return

    def _end(self, depth: int):
        for tag, _ in self.open[depth:]:
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
        del self.open[depth:]
        self.pieces.append((self.open[-1][1], " "))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                if tag in INLINE:
                    self.links -= tag == "a"
                    del self.open[depth]
                else:
                    self._end(depth)
                return
            if tag in INLINE and self.open[depth][0] in SCOPES:
                return

    def handle_data(self, data):
        if not self.hidden:
            element = self.open[-1][1]
            self.pieces.append((element, data))
            size = len(data) - data.count(" ")
            self.elements[element].text += size
            self.elements[element].linked += size if self.links else 0


class Model(NamedTuple):
    """``looks``: log-odds of content by each thing that an element looks like;
    ``parents``: chance of not content and content, by what the parent is."""

    looks: dict[str, float]
    parents: tuple[tuple[float, float], tuple[float, float]]


def _looks(element: Element, parent: Element) -> set[str]:
    share = element.linked / element.text if element.text else -1
    linked = "none" if share < 0 else "plain" if share < 0.3 else "mixed" if share < 0.8 else "linked"
    around = {f"in {look}" for look in (f"<{parent.tag}>", *parent.words)}
    return {f"<{element.tag}>", f"{linked} text", *element.words, *around}


def _gather(elements: list[Element]) -> None:
    """Add each element's text to those around it."""
    for element in reversed(elements[1:]):
        elements[element.parent].text += element.text
        elements[element.parent].linked += element.linked


def train(pages: list[str] = LABELLED_PAGES, smoothing: float = 0.05) -> Model:
    """Count the factors in pages whose elements carry ``data-main="yes"`` or
    ``"no"``; what has no such mark is labelled as the element around it."""
    looks: dict[bool, Counter] = {True: Counter(), False: Counter()}
    pairs: Counter = Counter()
    totals: Counter = Counter()
    for page in pages:
        elements = Tree(page).elements
        _gather(elements)
        for element in elements[1:]:
            label = bool(element.label)
            looks[label].update(_looks(element, elements[element.parent]))
            totals[label] += 1
            pairs[bool(elements[element.parent].label), label] += 1
    odds = {look: math.log((looks[True][look] + smoothing) / (totals[True] + 2 * smoothing))
            - math.log((looks[False][look] + smoothing) / (totals[False] + 2 * smoothing))
            for look in {*looks[True], *looks[False]}}
    given = lambda a, b: (pairs[a, b] + smoothing) / (pairs[a, True] + pairs[a, False] + 2 * smoothing)
    return Model(odds, tuple((given(a, False), given(a, True)) for a in (False, True)))


def mark_content(elements: list[Element], model: Model) -> None:
    """Set each element's probability of being content by passing messages
    from the leaves to the root and back. Messages are log-odds."""
    (nn, nc), (cn, cc) = model.parents
    _gather(elements)
    for element in elements:
        element.odds = sum(model.looks.get(look, 0.0) for look in _looks(element, elements[element.parent]))
    elements[0].odds = -2.0  # a page as a whole is not its main text
    for element in reversed(elements[1:]):
        own = math.exp(max(-30.0, min(30.0, element.odds)))
        element.up = math.log((cn + cc * own) / (nn + nc * own))
        elements[element.parent].odds += element.up
    elements[0].content = elements[0].odds
    for element in elements[1:]:
        rest = math.exp(max(-30.0, min(30.0, elements[element.parent].content - element.up)))
        down = math.log((nc + cc * rest) / (nn + cn * rest))
        element.content = element.odds + down


def page_text(html: str, model: Model) -> str:
    tree = Tree(html)
    mark_content(tree.elements, model)
    return " ".join("".join(text if tree.elements[i].content > 0 else " " for i, text in tree.pieces).split())


def main_text(spark: SparkSession, html: Column, model: Model | None = None) -> Column:
    """The main text of each page: character references decoded, white space
    within a block turned into one space, blocks joined by one space. Empty for
    null, and for pages without main text."""
    shared = spark.sparkContext.broadcast(tuple(model or train()))

    def extract(pages: pa.Array) -> pa.Array:
        known = Model(*shared.value)
        return pa.array((page_text(page.as_py() or "", known) for page in pages), pa.string())

    return F.arrow_udf(extract, "string")(html)
