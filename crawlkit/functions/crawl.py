"""Scalar rules of the crawl reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Response-time limits in milliseconds: a page delay of SLOW_MS or more is slow
# (bucket 1), above FAST_MS is medium (bucket 2), FAST_MS or less is fast (bucket 3).
SLOW_MS = 1000
FAST_MS = 500

# Tag type of an H1 heading in the page-tag table.
H1_TAG = 2

# Labels: a catalogue row without a usable id and path, and a link target that is not a
# catalogued page.
UNKNOWN_DIR = "unknown"
EXTERNAL_DIR = "external"

# The leading '/', the following run of characters other than '/', and the next '/' if
# there is one.
FIRST_DIR_PATTERN = r"^/[^/]*/?"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def page_delay(delay1: str | Column = "delay1_ms", delay2: str | Column = "delay2_ms") -> Column:
    """Mean of the two delays in 64-bit integers, truncated toward zero (500 and 501 give
    500, -1 and -2 give -1). NULL when either delay is NULL."""
    return int_div(_col(delay1) + _col(delay2), F.lit(2))


def int_div(numerator: Column, denominator: Column) -> Column:
    """Integer division truncated toward zero (SQL ``div``), exact on 64-bit values."""
    return F.call_function("div", numerator, denominator)


def delay_bucket(delay: str | Column) -> Column:
    """1 for a delay of at least SLOW_MS, 2 above FAST_MS, 3 otherwise (negatives
    included); NULL for a NULL delay."""
    d = _col(delay)
    return (
        F.when(d >= SLOW_MS, F.lit(1))
        .when(d > FAST_MS, F.lit(2))
        .when(d.isNotNull(), F.lit(3))
        .cast("int")
    )


def first_dir(path: str | Column = "path") -> Column:
    """Lower-cased first directory of a URL path: '/Shop/a.html' gives '/shop/', '/shop'
    gives '/shop', '/' gives '/'. Query strings are kept. Only meaningful for paths that
    start with '/'."""
    return F.lower(F.regexp_extract(_col(path), FIRST_DIR_PATTERN, 0))


def is_valid_catalogue_row(url_id: str | Column = "url_id", path: str | Column = "path") -> Column:
    """A catalogue row is usable when it has an id and a path starting with '/'."""
    p = _col(path)
    return _col(url_id).isNotNull() & p.isNotNull() & p.startswith("/")
