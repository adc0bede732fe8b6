"""The main text of web pages."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Elements whose text is never part of an article.
OUTSIDE = {"head", "script", "style", "noscript", "template", "svg", "iframe", "object", "nav", "footer", "aside", "form", "button", "select", "textarea", "dialog", "menu"}
#: Of these, a page may be wrapped in one as a whole.
WRAPPERS = {"form"}
#: Names in a class, id or role that mark such parts of a page.
MARKS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "consent", "cookie", "cookies", "footer", "menu", "menubar",
    "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "popup", "promo", "share", "sharing", "sidebar", "social", "sponsor", "sponsored",
    "subscribe", "toolbar", "widget",
}
#: The same for parts that hold articles of their own.
OTHERS = {"comment", "comments", "disqus", "related"}
#: Words that may stand beside these in a longer name, such as "site-footer".
PLAIN = {
    "area", "articles", "bar", "block", "body", "bottom", "box", "buttons", "container", "global", "inner", "item", "items", "left", "link", "links", "list", "main",
    "outer", "page", "panel", "posts", "primary", "reader", "right", "secondary", "section", "signup", "site", "text", "thread", "top", "user", "wrap", "wrapper",
}
REGIONS = {"article", "main"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3",
    "h4", "h5", "h6", "header", "hr", "html", "legend", "li", "main", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul",
}
#: Blocks that hold text and not other blocks, as a rule.
TEXTS = {"address", "blockquote", "caption", "dd", "dt", "figcaption", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "legend", "li", "p", "pre", "summary", "tr"}
SPACED = {"br", "td", "th"}
VOID = {"hr", "br", "img", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr"}
#: Elements that end an open one of the same kind, unless one of these lies between them.
LISTED = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}}
#: How much more a block counts in an ``article`` or ``main`` element.
BONUS = 2.0
#: Weights of a Gaussian over a block and its two neighbours on either side.
SMOOTH = np.exp(-0.5 * np.arange(-2, 3) ** 2)


def _marked(attrs: list[tuple[str, str | None]]) -> set[str]:
    """The marks in the names of an element. A name counts as a whole: each of its words must be known,
    so that neither "with-sidebar" nor "share-price" is one."""
    found = set()
    for name in " ".join(value or "" for key, value in attrs if key in ("class", "id", "role")).lower().split():
        words = set(re.split(r"[-_0-9]+", name)) - {""}
        if words <= MARKS | OTHERS | PLAIN:
            found |= words & (MARKS | OTHERS)
    return found


class _Blocks(HTMLParser):
    """Collects blocks of text with their number of tags and the place they lie in: the outermost
    ``article`` or ``main`` element (a positive number) or the innermost other one (a negative)."""

    #: Whether text counts: inside, outside unless an article starts, or outside for good.
    INSIDE, OUTSIDE, NEVER = 0, 1, 2

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int]] = []
        self.open: list[tuple[str, int, int]] = []  # tag, whether its text counts, place
        self.parts: list[str] = []
        self.tags = self.places = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((text, self.tags, self.open[-1][2] if self.open else 0))
        self.parts, self.tags = [], 0

    def end_implied(self, tag: str) -> None:
        """End an open paragraph before a block, and an open list item before the next one."""
        for k in range(len(self.open) - 1, -1, -1):
            name = self.open[k][0]
            if name == "p" or name == tag and tag in LISTED:
                del self.open[k:]
            elif name in LISTED.get(tag, BLOCKS):
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
            self.end_implied(tag)
        elif tag in SPACED:
            self.parts.append(" ")
        self.tags += 1
        counts, place = self.open[-1][1:] if self.open else (self.INSIDE, 0)
        marks = _marked(attrs) if tag not in ("html", "body") else set()
        if marks & OTHERS or tag in OUTSIDE - WRAPPERS:
            counts = self.NEVER
        elif marks or tag in WRAPPERS or tag == "header" and place <= 0:
            counts = max(counts, self.OUTSIDE)
        elif tag in REGIONS and counts == self.OUTSIDE and place <= 0:
            counts = self.INSIDE
        if place <= 0 and tag in BLOCKS and tag not in TEXTS:
            self.places += 1
            place = self.places if tag in REGIONS else -self.places
        if tag not in VOID and (tag in BLOCKS or tag in OUTSIDE or marks):
            self.open.append((tag, counts, place))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                break
            if tag == "p" or self.open[k][0] in REGIONS and tag not in REGIONS | {"body", "html"}:
                break  # a stray end tag does not end what it lies in

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.parts.append(data)


def main_text(html: str) -> str:
    """The article of a page: its blocks in order, with an empty line between them.

    Menus, adverts and the like are left out by their elements and names. Of the other blocks, the
    ratio of text to tags is smoothed over neighbours, and blocks above half of the mean ratio form
    clusters. Text in an ``article`` or ``main`` element counts twice. If most of the clusters' text lies
    in such elements, these are taken whole, however short their other blocks are. Otherwise the
    text runs from the first cluster to the last, with the blocks around them, such as a headline,
    that lie in the same element.
    """
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    if not parser.blocks:
        return ""
    texts, tags, places = zip(*parser.blocks, strict=True)
    size, places = np.array([len(t) for t in texts]), np.array(places)
    ratio = size / (1 + np.array(tags)) * np.where(places > 0, BONUS, 1)
    smooth = np.convolve(ratio, SMOOTH)[2:-2] / np.convolve(np.ones(len(ratio)), SMOOTH)[2:-2]
    chosen = smooth >= min(smooth.max(), smooth.mean() / 2)
    inside = chosen & (places > 0)
    if BONUS * size[inside].sum() >= size[chosen & ~inside].sum():
        taken = np.isin(places, places[inside])
    else:
        ends = np.flatnonzero(chosen & ~inside)
        held = set(places[ends].tolist())
        first, last = ends[0], ends[-1]
        while first > 0 and places[first - 1] in held:
            first -= 1
        while last + 1 < len(places) and places[last + 1] in held:
            last += 1
        taken = (np.arange(len(places)) >= first) & (np.arange(len(places)) <= last)
    return "\n\n".join(t for t, keep in zip(texts, taken, strict=True) if keep)


def text_of_pages(html: Column) -> Column:
    """:func:`main_text` as a column; null for null."""

    def run(column: pa.Array) -> pa.Array:
        return pa.array([None if page is None else main_text(page) for page in column.to_pylist()], pa.string())

    return F.arrow_udf(run, "string")(html)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text``, the main text, and ``n_chars``, its number of characters.

    A null or empty page and one without an article have an empty text. All other columns stay;
    columns named ``text`` or ``n_chars`` are replaced. Repeated rows are treated alike.
    """
    names = [c for c in pages.columns if c not in ("html", "text", "n_chars")]
    out = pages.select(*names, F.coalesce(text_of_pages(F.col("html")), F.lit("")).alias("text"))
    return out.withColumn("n_chars", F.char_length("text").cast("long"))
