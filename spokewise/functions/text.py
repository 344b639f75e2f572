"""Delimited text lines.

Loads split on a literal separator with no quoting: quotes and apostrophes are data.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longest value a text column keeps (VARCHAR(255)).
MAX_TEXT = 255

# The field that stands for "no value" in bulk-load files.
NULL_MARKER = "\\N"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_one_cr(line: Column | str) -> Column:
    """Drop one trailing carriage return (files written with CRLF line ends)."""
    return F.regexp_replace(_c(line), r"\r\z", "")


def split_fields(line: Column | str, sep: str = ";", keep_trailing_empty: bool = True) -> Column:
    """Split on a literal separator into an array of strings.

    With ``keep_trailing_empty=False`` empty fields at the end are dropped while inner
    empty fields stay, which is how Java's ``String.split`` reads a line.
    """
    pattern = re.escape(sep)
    arr = F.split(_c(line), pattern, -1)
    if keep_trailing_empty:
        return arr
    trimmed = F.regexp_replace(_c(line), f"(?:{pattern})+\\z", "")
    return F.when(trimmed == "", F.array()).otherwise(F.split(trimmed, pattern, -1))


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (from 0) of a split line as the load binds it.

    A missing field and the null marker both read as the empty string.
    """
    v = F.get(fields, i)
    return F.when(v.isNull() | (v == NULL_MARKER), F.lit("")).otherwise(v)


def cut(c: Column | str, n: int = MAX_TEXT) -> Column:
    """The first ``n`` characters of a text value."""
    return F.substring(_c(c), 1, n)
