"""Headlines from landed quote news pages.

Pages are parsed on the executors with the standard library's HTML parser,
one Arrow batch of pages at a time (``mapInPandas``): each task parses whole
pages and emits, per page, which selector matched, how many elements it
found and the texts of the first ``limit``.  Selection rule: the ``div``
elements whose class attribute contains the word ``headline``; when a page
has none, its ``h3`` elements.  A title is the element's text content (all
nested text, entities decoded) with surrounding white space removed.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.functions.columns import utc_date

# Elements that never have an end tag in HTML.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split())
HEADLINE_LIMIT = 10
# Weight of each word that tells good news from bad.
WORD_WEIGHTS = {"approval": 1, "expansion": 1, "growth": 1, "rally": 1, "upgrade": 1,
                "downgrade": -1, "lawsuit": -1, "recall": -1, "slump": -1, "strike": -1}
PAGE_SCHEMA = (
    "page_id long, symbol string, date date, selector string, found int, titles array<string>")


class _ElementTexts(HTMLParser):
    """Collects the text of every ``div.headline`` and every ``h3``, in
    document order of their start tags; nested matches are each collected."""

    def __init__(self, div_class: str, heading: str):
        super().__init__(convert_charrefs=True)
        self.div_class = div_class
        self.heading = heading
        self.stack: list[str] = []
        self.open: list[tuple[int, str, list[str]]] = []  # (depth, kind, chunks)
        self.divs: list[list[str]] = []
        self.headings: list[list[str]] = []

    def handle_starttag(self, tag, attrs):
        if tag in VOID_ELEMENTS:
            return
        self.stack.append(tag)
        kind = None
        if tag == "div":
            classes = " ".join(v or "" for k, v in attrs if k == "class").split()
            if self.div_class in classes:
                kind = "div"
        elif tag == self.heading:
            kind = "heading"
        if kind:
            chunks: list[str] = []
            (self.divs if kind == "div" else self.headings).append(chunks)
            self.open.append((len(self.stack), kind, chunks))

    def handle_startendtag(self, tag, attrs):
        pass

    def handle_endtag(self, tag):
        if tag not in self.stack:
            return
        while self.stack:
            top = self.stack.pop()
            while self.open and self.open[-1][0] > len(self.stack):
                self.open.pop()
            if top == tag:
                break

    def handle_data(self, data):
        for _, _, chunks in self.open:
            chunks.append(data)


def page_headlines(html: str | None, limit: int = HEADLINE_LIMIT, div_class: str = "headline",
                   heading: str = "h3") -> tuple[str | None, int, list[str]]:
    """(selector, found, first ``limit`` titles) of one page."""
    parser = _ElementTexts(div_class, heading)
    if html:
        parser.feed(html)
        parser.close()
    if parser.divs:
        selector, elements = f"div.{div_class}", parser.divs
    elif parser.headings:
        selector, elements = heading, parser.headings
    else:
        return None, 0, []
    return selector, len(elements), ["".join(c).strip() for c in elements[:limit]]


def _parse_batches(batches: Iterator[pd.DataFrame], limit: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        parsed = [page_headlines(h, limit) for h in batch["html"]]
        yield pd.DataFrame({
            "page_id": batch["page_id"].astype("int64"),
            "symbol": batch["symbol"],
            "date": batch["date"],
            "selector": [p[0] for p in parsed],
            "found": [p[1] for p in parsed],
            "titles": [p[2] for p in parsed],
        })


def headline_counts(pages: DataFrame, limit: int = HEADLINE_LIMIT) -> DataFrame:
    """Per page: selector used, elements found and titles kept (first ``limit``)."""
    return pages.select("page_id", "symbol", utc_date("fetched_at").alias("date"),
                        "html").mapInPandas(
        lambda it: _parse_batches(it, limit), PAGE_SCHEMA)


def headlines(pages: DataFrame, limit: int = HEADLINE_LIMIT) -> DataFrame:
    """One row per kept headline: page_id, symbol, position (1-based), title, date."""
    rows = headline_counts(pages, limit).select(
        "page_id", "symbol", "date", F.posexplode("titles").alias("_pos", "title"))
    return rows.select("page_id", "symbol", (F.col("_pos") + 1).cast("int").alias("position"),
                       "title", "date")


def sentiment(title: str | Column, weights: Mapping[str, float] = WORD_WEIGHTS) -> Column:
    """Mean weight of the title's words that have one, repeats included; 0 without any."""
    title = F.col(title) if isinstance(title, str) else title
    if not weights:
        return F.lit(0.0)
    table = F.create_map(*[F.lit(x) for word, weight in weights.items() for x in (word, float(weight))])
    words = F.regexp_extract_all(F.lower(title), F.lit(r"(\p{L}+)"))
    found = F.filter(F.transform(words, lambda w: F.try_element_at(table, w)), lambda x: x.isNotNull())
    total = F.aggregate(found, F.lit(0.0), lambda a, x: a + x)
    return F.coalesce(F.try_divide(total, F.size(found)), F.lit(0.0))
