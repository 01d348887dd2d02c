"""UDFs around the per-page HTML scan.

Only the ``html`` column travels to Python; the results are small (a title,
a few integer offsets, link strings), and the page text itself stays in the
JVM, where ``substr`` cuts the chosen element out of it.
"""

from __future__ import annotations

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

import pressroom
from pressroom.functions.htmlscan import passages, scan, visible_text
from pressroom.functions.text import WHITESPACE

# Ship the package's code with each UDF so executors need not have it installed.
cloudpickle.register_pickle_by_value(pressroom)

CANDIDATE = T.StructType(
    [
        T.StructField("rule", T.IntegerType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("start", T.IntegerType()),
        T.StructField("len", T.IntegerType()),
    ]
)
PAGE_PARTS = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("candidates", T.ArrayType(CANDIDATE)),
    ]
)


def _parts(page: str | None) -> tuple:
    """Title and candidates of a page."""
    return (None, []) if page is None else scan(page, want_content=True)[:2]


def _page_parts(pages: pd.Series) -> pd.DataFrame:
    """``_parts`` of a series of pages."""
    return pd.DataFrame([_parts(page) for page in pages], columns=PAGE_PARTS.names)


def _per_page(function, kind: T.DataType):
    """A UDF that gets pages one by one.  They reach Python a hundred at a time,
    while an Arrow batch holds thousands: with long pages, more than a worker's memory."""
    return F.udf(function, kind, useArrow=False).asNondeterministic()


# Marked non-deterministic so the optimizer never copies the scan into a
# pushed-down filter: each page is scanned exactly once, after the input has
# been spread over the cluster.
_page_parts_udf = _per_page(_parts, PAGE_PARTS)


def page_parts(html: Column) -> Column:
    """``struct<title, candidates>`` of a page: its decoded title and the
    content-rule matches ``array<struct<rule, pos, start, len>>``."""
    return _page_parts_udf(html)


def story_links(html: Column, row_class: str = "athing") -> Column:
    """``array<string>`` of story-link hrefs of a listing page, in page order:
    ``a`` elements directly under a ``td`` whose parent's class is exactly
    ``row_class``."""

    def links(page: str | None) -> list[str]:
        return [] if page is None else scan(page, want_content=False, link_row_class=row_class)[2]

    return _per_page(links, T.ArrayType(T.StringType()))(html)


_visible_texts_udf = _per_page(lambda element: None if element is None else visible_text(element), T.StringType())


def text_words(element: Column) -> Column:
    """``array<string>`` of the words of an element's visible text, in order: its
    longest runs of letters, marks and numbers, lower-cased."""
    runs = F.regexp_extract_all(_visible_texts_udf(element), F.lit(r"([\p{L}\p{M}\p{N}]+)"))
    return F.transform(runs, F.lower)


_passages_udf = _per_page(lambda element: None if element is None else passages(element), T.ArrayType(T.StringType()))


def text_passages(element: Column) -> Column:
    """``array<string>`` of the passages of an element's visible text, in order: each
    run of white space is one space, and empty passages are left out."""
    spaced = F.transform(_passages_udf(element), lambda p: F.btrim(F.regexp_replace(p, f"[{WHITESPACE}]+", " ")))
    return F.filter(spaced, lambda p: p != "")
