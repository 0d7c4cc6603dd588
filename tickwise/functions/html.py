"""Extracting headlines, post titles and next-page links from fetched blog pages.

A small event parser on Python's standard ``html.parser`` runs inside an
Arrow-batched pandas UDF; Spark spreads the pages over tasks.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

PAGE_FIELDS = StructType([
    StructField("headline", StringType()),
    StructField("titles", ArrayType(StringType())),
    StructField("has_next", BooleanType()),
])


def _classes(attrs) -> set[str]:
    for name, value in attrs:
        if name == "class" and value:
            return set(value.split())
    return set()


class PageParser(HTMLParser):
    """Collects the text of the first ``h1``, of each ``h2.post-title`` and whether an
    ``a`` with classes ``next`` and ``page-numbers`` occurs."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.headline = None
        self.titles = []
        self.has_next = False
        self._h1_depth = 0
        self._h1_done = False
        self._h1_parts = []
        self._h2_depth = 0
        self._h2_parts = None

    def handle_starttag(self, tag, attrs):
        if tag == "h1":
            if self._h1_depth or not self._h1_done:
                self._h1_depth += 1
        elif tag == "h2":
            if self._h2_depth:
                self._h2_depth += 1
            elif "post-title" in _classes(attrs):
                self._h2_depth = 1
                self._h2_parts = []
        elif tag == "a":
            cls = _classes(attrs)
            if "next" in cls and "page-numbers" in cls:
                self.has_next = True

    def handle_endtag(self, tag):
        if tag == "h1" and self._h1_depth:
            self._h1_depth -= 1
            if not self._h1_depth:
                self._h1_done = True
                self.headline = "".join(self._h1_parts)
        elif tag == "h2" and self._h2_depth:
            self._h2_depth -= 1
            if not self._h2_depth:
                self.titles.append("".join(self._h2_parts))
                self._h2_parts = None

    def handle_data(self, data):
        if self._h1_depth:
            self._h1_parts.append(data)
        if self._h2_depth:
            self._h2_parts.append(data)

    def finish(self):
        self.close()
        if self._h1_depth and not self._h1_done:
            self.headline = "".join(self._h1_parts)
        if self._h2_depth and self._h2_parts is not None:
            self.titles.append("".join(self._h2_parts))
        return self.headline, self.titles, self.has_next


def parse_page(html: str | None):
    if html is None:
        return None, [], False
    parser = PageParser()
    parser.feed(html)
    return parser.finish()


@F.pandas_udf(PAGE_FIELDS)
def page_fields(html: pd.Series) -> pd.DataFrame:
    """(headline, titles, has_next) of each page."""
    rows = [parse_page(h) for h in html]
    return pd.DataFrame(rows, columns=["headline", "titles", "has_next"])
