"""Job-criteria extraction from posting detail pages.

A detail page lists criteria as ``<li>`` items whose class list holds the
token ``description__job-criteria-item``; each item carries a heading in its
first ``<h3>`` and a value in its first ``<span>``. Pages are untidy HTML
(unclosed tags, decoy classes, navigation lists), which neither ``xpath`` nor
regular expressions handle, so the pages are parsed with the standard
library's ``html.parser`` inside an Arrow-batched pandas UDF.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from jobflow.schemas import CRITERIA_TYPE

CRITERIA_CLASS = "description__job-criteria-item"

# Elements that never have content or an end tag in HTML.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)


class _Node:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []


class _TreeBuilder(HTMLParser):
    """Builds a light element tree; an end tag closes the nearest open match."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, {k: (v or "") for k, v in attrs})
        self.stack[-1].children.append(node)
        if tag not in VOID_ELEMENTS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(_Node(tag, {k: (v or "") for k, v in attrs}))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        # The parser may deliver one text in pieces, for example at a bare "<".
        children = self.stack[-1].children
        if children and isinstance(children[-1], str):
            children[-1] += data
        else:
            children.append(data)


def _walk(node: _Node):
    """All elements below ``node`` in document order, however deep."""
    waiting = node.children[::-1]
    while waiting:
        child = waiting.pop()
        if isinstance(child, _Node):
            yield child
            waiting += child.children[::-1]


def _first(node: _Node, tag: str) -> _Node | None:
    return next((n for n in _walk(node) if n.tag == tag), None)


def _sole_text(node: _Node) -> str | None:
    """The element's text when it is a single text, possibly inside one nested tag."""
    while True:
        if len(node.children) != 1:
            return None
        child = node.children[0]
        if isinstance(child, str):
            return child
        node = child


def _item_text(node: _Node | None) -> str | None:
    if node is None:
        return None
    text = _sole_text(node)
    if text is None:
        return None
    text = text.strip()
    return text or None


def criteria_pairs(html: str | None) -> list[dict[str, str]]:
    """(key, value) pairs of the page's criteria items, in document order.

    Items without an ``h3`` or ``span``, or whose heading or value is empty
    or mixes text with tags, are skipped. Unparseable HTML gives no pairs.
    """
    if not html or CRITERIA_CLASS not in html:
        return []
    builder = _TreeBuilder()
    try:
        builder.feed(html)
        builder.close()
    except Exception:
        return []
    pairs = []
    for node in _walk(builder.root):
        if node.tag != "li" or CRITERIA_CLASS not in node.attrs.get("class", "").split():
            continue
        key = _item_text(_first(node, "h3"))
        value = _item_text(_first(node, "span"))
        if key is not None and value is not None:
            pairs.append({"key": key, "value": value})
    return pairs


@F.pandas_udf(CRITERIA_TYPE)
def _extract_criteria_udf(html: pd.Series) -> pd.Series:
    return html.map(criteria_pairs)


def extract_criteria(html: Column) -> Column:
    """Criteria pairs of an HTML page as ``array<struct<key, value>>``."""
    return _extract_criteria_udf(html)


def merge_criteria(pairs: Column) -> Column:
    """One entry per distinct key, the last item's value winning, sorted by key."""
    indexed = F.transform(pairs, lambda p, i: F.struct(p["key"].alias("key"), p["value"].alias("value"), i.alias("pos")))
    last = F.filter(
        indexed,
        lambda p: ~F.exists(indexed, lambda q: (q["key"] == p["key"]) & (q["pos"] > p["pos"])),
    )
    return F.array_sort(F.transform(last, lambda p: F.struct(p["key"].alias("key"), p["value"].alias("value"))))


def criterion(criteria: Column, key: str) -> Column:
    """The value under ``key`` in a merged criteria array, or null."""
    hit = F.filter(criteria, lambda p: p["key"] == F.lit(key))
    return F.get(hit, 0)["value"]
